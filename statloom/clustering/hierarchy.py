"""Hierarchical clustering of micro-clusters. For exact single-linkage cuts of the rows, see ``density``."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from statloom.clustering.kmeans import lloyd, plus_plus_starts
from statloom.functions.draws import key_hash
from statloom.neighbors.centers import nearest_center, squared_distances
from statloom.numerics.arrow import Features
from statloom.numerics.blocks import Blocks
from statloom.numerics.quadratic import warn_not_converged

LINKAGES = {"complete": np.maximum, "single": np.minimum}
SEEDING_PASSES = 4
MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Hierarchy:
    """Micro-cluster centers and their ordered merges, each stored as (target, source, height)."""

    features: Features
    centers: np.ndarray
    merges: tuple[tuple[int, int, float], ...]

    def cut(self, df: DataFrame, k: int) -> DataFrame:
        """Cut into ``k`` clusters and append 1-based ``micro_cluster`` and ``cluster``, and the cluster's ``height``.

        Heights are distances between micro-cluster centers, so they underestimate the row-level cluster diameter.
        """
        labels = np.arange(len(self.centers))
        heights = np.zeros(len(self.centers))
        for target, source, height in self.merges[: max(len(self.centers) - k, 0)]:
            labels[labels == source] = target
            heights[target] = height
        cluster_ids = np.unique(labels, return_inverse=True)[1].astype(np.int32) + 1
        index = col("center")
        return nearest_center(df, self.features, self.centers).select(
            *df.columns,
            (index + 1).alias("micro_cluster"),
            lit(cluster_ids)[index].alias("cluster"),
            lit(heights[labels])[index].alias("height"),
        )


def build_hierarchy(
    df: DataFrame,
    key: str,
    features: Features,
    seed: int,
    linkage: str = "complete",
    micro_clusters: int = 100,
) -> Hierarchy:
    """Reduce the rows to k-means micro-clusters, then run agglomerative clustering on their centers."""
    with Blocks(df, x=features, key=key_hash(seed, key)) as blocks:
        initial_centers = plus_plus_starts(
            blocks, micro_clusters, 1, per_pass=-(-micro_clusters // SEEDING_PASSES)
        )
        runs = lloyd(
            blocks, initial_centers, max_iterations=MAX_ITERATIONS, tolerance=0.01
        )
    if not runs:
        return Hierarchy(features, np.empty((0, 0)), ())
    if not runs[0].settled:
        warn_not_converged("The micro-clustering", MAX_ITERATIONS)
    centers = runs[0].assigned_to[runs[0].sizes > 0]
    distances = np.sqrt(squared_distances(centers, centers))
    merges = []
    np.fill_diagonal(distances, np.inf)
    for _ in range(len(centers) - 1):
        target, source = sorted(np.unravel_index(distances.argmin(), distances.shape))
        merges.append((int(target), int(source), float(distances[target, source])))
        distances[target] = distances[:, target] = LINKAGES[linkage](
            distances[target], distances[source]
        )
        distances[source] = distances[:, source] = distances[target, target] = np.inf
    return Hierarchy(features, centers, tuple(merges))
