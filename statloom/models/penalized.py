"""Penalised least squares and feature selection.

The solvers take precomputed moments of ``[*features, y]`` (``rows``) instead of a DataFrame, so one pass over the
data covers a whole regularisation path or all candidate subsets. The intercept is never penalised.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from statloom.models.linear import LinearModel, solve_least_squares, model_from_slopes
from statloom.numerics import quadratic
from statloom.numerics.arrow import Features, make_batch_udf
from statloom.numerics.moments import Moments, moments_table

MAX_EXHAUSTIVE_FEATURES = 20


def difference_matrix(n_features: int, order: int = 1) -> np.ndarray:
    """Return the finite-difference matrix of the given order for adjacent slopes."""
    return np.diff(np.eye(n_features), order, axis=0)


def ridge(
    features: Features,
    rows: Moments,
    penalty: float,
    contrasts: np.ndarray | None = None,
) -> LinearModel:
    """Minimise RSS + penalty * sum((contrasts @ b) ** 2); ``contrasts`` defaults to the identity matrix."""
    gram = rows.scatter[:-1, :-1]
    penalty_matrix = np.eye(len(gram)) if contrasts is None else contrasts.T @ contrasts
    return model_from_slopes(
        features,
        rows,
        quadratic.solve(gram + penalty * penalty_matrix, rows.scatter[:-1, -1]),
    )


def fit_ridge_by_group(
    train: DataFrame, y: str, features: Sequence[str], by: Sequence[str], penalty: float
) -> DataFrame:
    """Fit ridge regression per group on the executors, for any number of groups: ``(*by, n, intercept, slopes)``."""
    p = len(features)

    def solve_batch(
        mean: np.ndarray, flat_scatter: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scatter = flat_scatter.reshape(-1, p + 1, p + 1)
        slopes = quadratic.solve(
            scatter[:, :p, :p] + penalty * np.eye(p), scatter[:, :p, p:]
        )[:, :, 0]
        return mean[:, p] - (slopes * mean[:, :p]).sum(axis=1), slopes

    fit_col = make_batch_udf(solve_batch, "intercept double, slopes array<double>")(
        "mean", "scatter"
    )
    return (
        moments_table(train, [*features, y], by)
        .withColumn("_fit", fit_col)
        .select(*by, "n", "_fit.*")
    )


def elastic_net(
    features: Features, rows: Moments, l1: float | np.ndarray, l2: float = 0.0
) -> LinearModel:
    """Minimise RSS / 2n + sum(l1 * |b|) + l2 * sum(b ** 2) / 2; a per-feature ``l1`` gives a weighted lasso."""
    gram = rows.scatter / (rows.weight or 1)
    p = len(gram) - 1
    slopes = quadratic.lasso(
        gram[:-1, :-1] + l2 * np.eye(p), gram[:-1, -1], np.broadcast_to(l1, p)
    )
    return model_from_slopes(features, rows, slopes)


def adaptive_lasso_weights(rows: Moments) -> np.ndarray:
    """Return adaptive lasso weights, 1 / |least-squares slope|, which penalise large slopes less (Zou 2006)."""
    with np.errstate(divide="ignore"):
        return 1 / np.abs(solve_least_squares((), rows).model.slopes)


def fused_lasso(
    features: Features, rows: Moments, penalty: float, contrasts: np.ndarray
) -> LinearModel:
    """Minimise RSS / 2 + penalty * sum(|contrasts @ b|)."""
    slopes = quadratic.solve_generalized_lasso(
        rows.scatter[:-1, :-1], rows.scatter[:-1, -1], penalty * contrasts
    )
    return model_from_slopes(features, rows, slopes)


def group_lasso(
    features: Sequence[str], rows: Moments, penalty: float
) -> list[LinearModel]:
    """Fit one model per response with a shared sparse feature set, from the moments of ``[*features, *responses]``.

    Minimises total RSS / 2n across responses, plus ``penalty`` times the sum of the L2 norms of each feature's slopes.
    """
    p = len(features)
    gram = rows.scatter / (rows.weight or 1)
    slopes = quadratic.group_lasso(gram[:p, :p], gram[:p, p:], penalty)
    return [
        model_from_slopes(features, rows.subset([*range(p), p + index]), b)
        for index, b in enumerate(slopes.T)
    ]


def select_features(
    features: Sequence[str],
    rows: Moments,
    method: str,
    max_exhaustive: int = MAX_EXHAUSTIVE_FEATURES,
) -> list[tuple[tuple[str, ...], float]]:
    """Return the selected features and their RSS for each subset size, using "best", "forward" or "backward" search.

    RSS values within rounding error count as ties, broken lexicographically by sorted feature names. The "best"
    search is exhaustive and raises ValueError for more than ``max_exhaustive`` features.
    """
    tolerance = 1e-12 * rows.scatter[-1, -1]

    def compute_rss(subset: tuple[str, ...]) -> float:
        subset_stats = rows.subset([*map(features.index, subset), len(features)])
        return (
            solve_least_squares(subset, subset_stats).model.mse(subset_stats)
            * rows.weight
            if rows.n
            else 0.0
        )

    def select_best_subset(
        subsets: Iterable[Iterable[str]],
    ) -> tuple[tuple[str, ...], float]:
        scores = {
            subset: compute_rss(subset) for subset in map(tuple, map(sorted, subsets))
        }
        min_rss = min(scores.values())
        return min(
            (subset, score)
            for subset, score in scores.items()
            if score <= min_rss + tolerance
        )

    if method == "best":
        if len(features) > max_exhaustive:
            raise ValueError(
                f"Exhaustive search handles up to {max_exhaustive} features; go stepwise."
            )
        return [
            select_best_subset(combinations(features, size))
            for size in range(1, len(features) + 1)
        ]
    if method == "forward":
        path = [select_best_subset([name] for name in features)]
        while len(selected := path[-1][0]) < len(features):
            path.append(
                select_best_subset(
                    [*selected, name] for name in features if name not in selected
                )
            )
        return path
    if method == "backward":
        path = [select_best_subset([features])]
        while len(selected := path[0][0]) > 1:
            path.insert(
                0, select_best_subset(combinations(selected, len(selected) - 1))
            )
        return path
    raise ValueError(f"Unknown search method {method!r}.")
