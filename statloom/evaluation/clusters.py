"""Clustering quality and agreement metrics. All are defined over pairs of rows but computed from aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from statloom.numerics.arrow import Features, make_batch_udf
from statloom.numerics.blocks import Block, Blocks
from statloom.operators.aggregates import summarize
from statloom.operators.columns import append_struct_fields
from statloom.sources.tables import create_literal_table


def adjusted_rand(df: DataFrame, a: str, b: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, n, ari)``: the adjusted Rand index of two label columns, over rows where both are non-null."""
    has_both_labels = col(a).isNotNull() & col(b).isNotNull()
    contingency = summarize(df, [*by, a, b], _rows=count_if(has_both_labels))
    margins = contingency.groupingSets(
        [[*by, a, b], [*by, a], [*by, b]], *by, a, b
    ).agg(F.sum("_rows").alias("_rows"), F.grouping_id().alias("_merged"))

    def pair_count_sql(grouping_id: int) -> str:
        return f"sum(cast(_rows as decimal(18, 0)) * cast(_rows - 1 as decimal(18, 0))) filter (where _merged = {grouping_id})"

    sums = {
        "n": "sum(_rows) filter (where _merged = 0)",
        "in_both": pair_count_sql(0),
        "in_a": pair_count_sql(1),
        "in_b": pair_count_sql(2),
    }
    return (
        summarize(margins, by, **{name: expr(sql) for name, sql in sums.items()})
        .selectExpr(
            *by,
            "n",
            "cast(n as decimal(18, 0)) * cast(n - 1 as decimal(18, 0)) as every",
            "double(in_a) * double(every - in_b) + double(in_b) * double(every - in_a) as room",
            "try_divide(2 * (double(in_both) * double(every) - double(in_a) * double(in_b)), room) as ari",
        )
        .drop("every", "room")
    )


def _compute_cluster_stats(
    df: DataFrame, features: Features, label: str
) -> dict[Any, tuple[int, np.ndarray, float]]:
    """Return the row count, mean and sum of squared distances to the mean for each non-null label."""

    def compute_block_stats(block: Block) -> tuple:
        mean = block.x[0] + (block.x - block.x[0]).mean(axis=0)
        return len(block.x), mean, float(((block.x - mean) ** 2).sum())

    def merge_stats(a: tuple, b: tuple) -> tuple:
        n, delta = a[0] + b[0], b[1] - a[1]
        return (
            n,
            a[1] + delta * (b[0] / n),
            a[2] + b[2] + delta @ delta * (a[0] * b[0] / n),
        )

    return Blocks(df.dropna(subset=label), x=features, group=label).fold_groups(
        compute_block_stats, merge_stats
    )


def within_cluster_sum_of_squares(
    df: DataFrame, features: Features, label: str
) -> DataFrame:
    """Return ``(label, n, wcss)``: each cluster's sum of squared distances to its mean."""
    rows = [
        (cluster_id, n, wcss)
        for cluster_id, (n, _, wcss) in _compute_cluster_stats(
            df, features, label
        ).items()
    ]
    return create_literal_table(
        df.sparkSession,
        rows,
        f"`{label}` {dict(df.dtypes)[label]}, n bigint, wcss double",
    )


def silhouette(df: DataFrame, features: Features, label: str) -> DataFrame:
    """Append ``other_label``, ``own_distance``, ``other_distance`` and ``silhouette`` to the labeled rows.

    Uses squared Euclidean distance, so a row's mean distance to a cluster can be derived from the cluster's mean and
    variance. The silhouette is 0 for singleton clusters or when there is only one cluster (Rousseeuw 1987).
    """
    cluster_stats = _compute_cluster_stats(df, features, label)
    cluster_ids = np.array([*cluster_stats, None], object)
    sizes = np.array([n for n, _, _ in cluster_stats.values()])

    def compute_distances(x: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        distance_terms = (
            (x - mean, wcss / n) for n, mean, wcss in cluster_stats.values()
        )
        mean_distances = np.column_stack(
            [
                np.einsum("ij,ij->i", delta, delta) + variance
                for delta, variance in distance_terms
            ]
        )
        rows = np.arange(len(x))
        cluster_idx = np.searchsorted(cluster_ids[:-1], labels)
        own_distance = (
            mean_distances[rows, cluster_idx]
            * (sizes / np.where(sizes > 1, sizes - 1, np.nan))[cluster_idx]
        )
        mean_distances[rows, cluster_idx] = np.inf if len(sizes) > 1 else np.nan
        return (
            cluster_ids[mean_distances.argmin(axis=1) - (len(sizes) == 1)],
            own_distance,
            mean_distances.min(axis=1),
        )

    schema = f"other_label {dict(df.dtypes)[label]}, own_distance double, other_distance double"
    with_distances = append_struct_fields(
        df.dropna(subset=label),
        make_batch_udf(compute_distances, schema)(features, label),
    )
    score = expr(
        "coalesce(try_divide(other_distance - own_distance, greatest(other_distance, own_distance)), 0)"
    )
    return with_distances.withColumn("silhouette", score)
