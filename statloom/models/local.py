"""Piecewise linear and local polynomial regression on a single feature."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_slope, when

from statloom.models.linear import solve_triangular_factor
from statloom.numerics.blocks import Block, Blocks, elementwise_merge
from statloom.numerics.selection import order_statistics
from statloom.operators.aggregates import summarize
from statloom.operators.ordering import equal_count_bins
from statloom.sources.tables import create_literal_table


def fit_piecewise_linear(train: DataFrame, y: str, x: str, n_buckets: int) -> DataFrame:
    """Fit a least-squares line per equal-frequency bucket of x: ``(bucket, n, x_min, x_max, intercept, slope)``."""
    has_variance = F.min(x) < F.max(x)
    return summarize(
        equal_count_bins(train.select(x, y), [x, y], n_buckets, name="bucket"),
        ["bucket"],
        n=count("*"),
        x_min=F.min(x),
        x_max=F.max(x),
        intercept=when(has_variance, regr_intercept(y, x)),
        slope=when(has_variance, regr_slope(y, x)),
    )


def fit_local_polynomial(
    train: DataFrame,
    y: str,
    x: str,
    eval_points: Sequence[float],
    degree: int = 2,
    span: float = 0.75,
) -> DataFrame:
    """Smooth y at the given points with tricube-weighted LOESS (Cleveland 1979): ``(at, bandwidth, fitted)``.

    A point's bandwidth is the exact radius covering the nearest ``span`` fraction of rows. ``fitted`` is null where
    the local fit is rank-deficient. All points share a few passes over the data, with no shuffle.
    """
    points = np.asarray(eval_points, np.float64)
    span_fraction = Fraction(span).limit_denominator(10**9)
    with Blocks(train, x=col(x).cast("double"), y=col(y).cast("double")) as blocks:
        _, kth_distances = order_statistics(
            blocks,
            lambda block: np.abs(block.x[:, None] - points),
            lambda n: [int(span_fraction * n) - 1],
        )
        bandwidths = kth_distances[:, 0] if kth_distances.size else points * np.nan

        def compute_qr_factors(block: Block) -> list[np.ndarray]:
            block_factors = []
            for point, bandwidth in zip(points, bandwidths):
                in_window = np.abs(block.x - point) < bandwidth
                u = (block.x[in_window] - point) / bandwidth
                terms = np.column_stack(
                    [np.vander(u, degree + 1, increasing=True), block.y[in_window]]
                )
                block_factors.append(
                    np.linalg.qr(terms * (1 - np.abs(u[:, None]) ** 3) ** 1.5, mode="r")
                )
            return block_factors

        factors = blocks.fold(
            compute_qr_factors,
            elementwise_merge(lambda a, b: np.linalg.qr(np.vstack([a, b]), mode="r")),
        )
    fits = [
        solve_triangular_factor(factor, degree + 1)
        for factor in factors or np.zeros((len(points), 1, degree + 2))
    ]
    rows = zip(
        points,
        bandwidths,
        (solution[0] if is_full_rank else None for solution, is_full_rank in fits),
    )
    return create_literal_table(
        train.sparkSession, rows, "at double, bandwidth double, fitted double"
    )
