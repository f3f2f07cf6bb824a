"""k-medoids clustering with Manhattan distance. Each cluster is represented by an input row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from statloom.functions.draws import key_hash
from statloom.numerics.arrow import Features, make_batch_udf
from statloom.numerics.blocks import Block, Blocks
from statloom.numerics.draws import sample_weighted_rows, equal_chances
from statloom.operators.columns import append_struct_fields

CANDIDATES_PER_DRAW = 128


def _manhattan_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return sum(np.abs(a[:, None] - b) for a, b in zip(points.T, others.T))


def kmedoids(
    df: DataFrame,
    key: str,
    features: Features,
    k: int,
    seed: int,
    tolerance: float = 2e-3,
) -> DataFrame:
    """Fit ``k`` medoids and append ``medoid``, the key of the nearest one, and the ``distance`` to it.

    Each pass computes the cost over all rows of swapping any medoid for one of a few hundred candidates (Schubert
    and Rousseeuw 2019). Candidates are sampled both near and far from the medoids, and resampled until a new sample
    has no swap that reduces the cost by the fraction ``tolerance``. A medoid is always assigned to itself; other
    ties go to the smaller key.
    """
    with Blocks(df, x=features, id=key, key=key_hash(seed, key)) as blocks:
        samples = sample_weighted_rows(blocks, equal_chances, k, stream=0)
        medoids = {
            row_id: point for rows in samples for row_id, point in zip(rows.id, rows.x)
        }
        iteration, improved = 0, len(medoids) == k
        while improved:
            iteration, improved = iteration + 1, False
            candidates = _sample_candidates(
                blocks, np.array(list(medoids.values())), iteration
            )
            while swap := _find_best_swap(blocks, medoids, candidates, tolerance):
                del medoids[swap[0]]
                medoids[swap[1]] = candidates[swap[1]]
                improved = True
    medoid_ids = np.array(sorted(medoids), object)
    points = np.array([medoids[row_id] for row_id in medoid_ids])

    def assign(x: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = _manhattan_distances(x, points)
        return medoid_ids[
            np.where(ids[:, None] == medoid_ids, -1.0, distances).argmin(axis=1)
        ], distances.min(axis=1)

    nearest = make_batch_udf(assign, f"medoid {dict(df.dtypes)[key]}, distance double")(
        features, key
    )
    return append_struct_fields(df, nearest)


def _sample_candidates(blocks: Blocks, medoids: np.ndarray, stream: int) -> dict:
    def compute_sampling_weights(block: Block) -> list[np.ndarray]:
        distance = _manhattan_distances(block.x, medoids).min(axis=1)
        return [distance, 1 / np.where(distance > 0, distance, np.inf) ** 2]

    samples = sample_weighted_rows(
        blocks, compute_sampling_weights, CANDIDATES_PER_DRAW, stream
    )
    return {row_id: point for rows in samples for row_id, point in zip(rows.id, rows.x)}


def _find_best_swap(
    blocks: Blocks, medoids: dict, candidates: dict, tolerance: float
) -> tuple | None:
    """Return the best (medoid ID, candidate ID) swap, or None unless its relative gain exceeds ``tolerance``."""
    candidate_ids = [row_id for row_id in candidates if row_id not in medoids]
    if not candidate_ids:
        return None
    medoid_points = np.array(list(medoids.values()))
    candidate_points = np.array([candidates[row_id] for row_id in candidate_ids])

    def compute_costs(block: Block) -> tuple[float, np.ndarray]:
        medoid_distances = _manhattan_distances(block.x, medoid_points)
        candidate_distances = _manhattan_distances(block.x, candidate_points)
        sorted_distances = np.sort(
            np.column_stack([medoid_distances, np.full(len(block.x), np.inf)]), axis=1
        )
        cost_if_kept = np.minimum(candidate_distances, sorted_distances[:, :1])
        cost_if_removed = np.minimum(candidate_distances, sorted_distances[:, 1:2])
        memberships = np.eye(len(medoid_points))[medoid_distances.argmin(axis=1)]
        return sorted_distances[:, 0].sum(), cost_if_kept.sum(
            axis=0
        ) + memberships.T @ (cost_if_removed - cost_if_kept)

    current_cost, swap_costs = blocks.fold(compute_costs)
    medoid_idx, candidate_idx = np.unravel_index(swap_costs.argmin(), swap_costs.shape)
    return (
        (list(medoids)[medoid_idx], candidate_ids[candidate_idx])
        if swap_costs.min() < (1 - tolerance) * current_cost
        else None
    )
