"""Column means and cross-products, computed in a single pass. Most models are fitted from these statistics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from statloom.functions import ColumnOrName, as_column, quoted
from statloom.numerics.arrow import Features
from statloom.numerics.blocks import MAX_GROUPS, Block, Blocks
from statloom.operators.aggregates import summarize
from statloom.sources.tables import create_literal_table


class Moments(NamedTuple):
    """Row count, total weight, weighted means and weighted scatter matrix (centred cross-products)."""

    n: int
    weight: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, n_columns: int) -> Moments:
        """Return the moments of an empty dataset."""
        return cls(0, 0.0, np.full(n_columns, np.nan), np.zeros((n_columns, n_columns)))

    @classmethod
    def of_parts(cls, parts: Iterable[tuple]) -> Moments:
        """Merge partial moments computed on disjoint sets of rows."""
        return cls(*reduce(merge_moments, parts))

    @property
    def covariance(self) -> np.ndarray:
        """The sample covariance matrix, assuming unweighted rows."""
        return self.scatter / max(self.n - 1, 1)

    @property
    def sd(self) -> np.ndarray:
        """The sample standard deviations; exactly 0 for a constant column."""
        return np.sqrt(np.diag(self.covariance))

    @property
    def cross_products(self) -> np.ndarray:
        """The uncentred matrix X'WX."""
        return (
            self.scatter + self.weight * np.outer(self.mean, self.mean)
            if self.n
            else self.scatter
        )

    def standardized(self, columns: slice = slice(None)) -> Moments:
        """Return the moments after scaling ``columns`` to zero mean and unit variance. Constant columns become 0."""
        mean = self.mean.copy()
        factor = np.ones(len(self.mean))
        mean[columns] = 0
        factor[columns] = 1 / np.where(self.sd > 0, self.sd, np.inf)[columns]
        return self._replace(mean=mean, scatter=self.scatter * np.outer(factor, factor))

    def subset(self, columns: Sequence[int]) -> Moments:
        """Return the moments of the columns at the given indexes."""
        return self._replace(
            mean=self.mean[list(columns)],
            scatter=self.scatter[np.ix_(columns, columns)],
        )


def block_moments(x: np.ndarray, weights: np.ndarray | None = None) -> tuple:
    """Compute one block's :class:`Moments` fields. Subtracting the first row makes constant columns exactly 0."""
    if weights is not None:
        x, weights = x[weights > 0], weights[weights > 0]
    if not len(x):
        return 0, 0.0, np.full(x.shape[1], np.nan), np.zeros((x.shape[1], x.shape[1]))
    centred = x - x[0]
    offset = np.average(centred, axis=0, weights=weights)
    centred -= offset
    if weights is not None:
        centred *= np.sqrt(weights)[:, None]
    return (
        len(x),
        float(len(x) if weights is None else weights.sum()),
        x[0] + offset,
        centred.T @ centred,
    )


def merge_moments(a: tuple, b: tuple) -> tuple:
    """Merge the moments of two sets of rows, avoiding catastrophic cancellation (Chan, Golub and LeVeque 1979)."""
    if not (a[0] and b[0]):
        return a if a[0] else b
    weight, delta = a[1] + b[1], b[2] - a[2]
    return (
        a[0] + b[0],
        weight,
        a[2] + delta * (b[1] / weight),
        a[3] + b[3] + np.outer(delta, delta) * (a[1] * b[1] / weight),
    )


def _weighted_block_moments(block: Block) -> tuple:
    return block_moments(block.x, getattr(block, "w", None))


def moments_from_blocks(blocks: Blocks, n_columns: int = 0) -> Moments:
    """Compute the moments of the field ``x``, weighted by the field ``w`` if present."""
    summary = blocks.fold(_weighted_block_moments, merge_moments)
    return Moments(*summary) if summary else Moments.empty(n_columns)


def moments(
    df: DataFrame, columns: Features, weight: ColumnOrName | None = None
) -> Moments:
    """Compute the moments of numeric rows with no missing values. Rows with a non-positive weight are excluded."""
    return moments_from_blocks(
        Blocks(df, x=columns, w=weight),
        len(columns) if isinstance(columns, list | tuple) else 0,
    )


def moments_by_group_to_dict(
    df: DataFrame,
    columns: Features,
    by: ColumnOrName,
    weight: ColumnOrName | None = None,
    max_classes: int = MAX_GROUPS,
) -> dict[Any, Moments]:
    """Collect the moments for each non-null value of ``by``. Raises if there are more than ``max_classes`` groups."""
    blocks = Blocks(df.where(as_column(by).isNotNull()), x=columns, w=weight, group=by)
    summaries = blocks.fold_groups(_weighted_block_moments, merge_moments, max_classes)
    return {key: Moments(*summary) for key, summary in summaries.items()}


def moments_table(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return per-group moments as ``(*by, n, mean, scatter)``, with the scatter matrix flattened.

    Scales to any number of groups, but is intended for a small number of columns.
    """
    indexes = range(len(columns))
    pairs = list(combinations_with_replacement(indexes, 2))
    names = [quoted(name) for name in columns]
    means = [f"avg({name})" for name in names]
    products = {
        (i, j): f"covar_pop({names[i]}, {names[j]}) * count(*)" for i, j in pairs
    }
    varies = [f"min({name}) < max({name})" for name in names]
    scatter_exprs = (
        f"if({varies[i]} and {varies[j]}, {products[min(i, j), max(i, j)]}, 0)"
        for i in indexes
        for j in indexes
    )
    return summarize(
        df,
        by,
        n=count("*"),
        mean=expr(f"array({', '.join(means)})"),
        scatter=expr(f"array({', '.join(scatter_exprs)})"),
    )


def triangular_factors(
    df: DataFrame, columns: Features, by: ColumnOrName
) -> dict[Any, tuple[int, np.ndarray]]:
    """Return each group's row count and R factor, using tall-skinny QR factorisation (Demmel et al. 2012).

    R'R equals X'X, but working with R avoids squaring the condition number, which matters for polynomial terms.
    """
    return Blocks(df, x=columns, group=by).fold_groups(
        lambda block: (len(block.x), np.linalg.qr(block.x, mode="r")),
        lambda a, b: (a[0] + b[0], np.linalg.qr(np.vstack([a[1], b[1]]), mode="r")),
    )


def _pairwise_moments(block: Block) -> tuple:
    """Compute pairwise-complete statistics: entry [i, j] describes column i over rows where both i and j are finite."""
    is_finite = np.isfinite(block.x)
    mask = is_finite.astype(np.float64)
    zero_filled = np.where(is_finite, block.x, 0.0)
    shift = np.array(
        [
            np.median(values[rows]) if rows.any() else 0.0
            for values, rows in zip(zero_filled.T, is_finite.T)
        ]
    )
    shifted = (zero_filled - shift) * mask
    n, sums = mask.T @ mask, shifted.T @ mask
    offset = sums / np.maximum(n, 1)
    values = np.where(is_finite, block.x, np.nan)
    mins = np.column_stack(
        [np.fmin.reduce(values[rows], initial=np.inf) for rows in is_finite.T]
    )
    maxs = np.column_stack(
        [np.fmax.reduce(values[rows], initial=-np.inf) for rows in is_finite.T]
    )
    sum_squares = (shifted**2).T @ mask - sums * offset
    scatter = shifted.T @ shifted - sums * offset.T
    return (
        n,
        shift[:, None] + offset,
        sum_squares,
        scatter,
        zero_filled.T @ zero_filled,
        mins,
        maxs,
    )


def _merge_pairwise(a: tuple, b: tuple) -> tuple:
    n, delta = a[0] + b[0], b[1] - a[1]
    b_fraction = b[0] / np.maximum(n, 1)
    sum_squares = a[2] + b[2] + delta * delta * a[0] * b_fraction
    scatter = a[3] + b[3] + delta * delta.T * a[0] * b_fraction
    return (
        n,
        a[1] + delta * b_fraction,
        sum_squares,
        scatter,
        a[4] + b[4],
        np.minimum(a[5], b[5]),
        np.maximum(a[6], b[6]),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the cross-product, covariance and correlation of each column pair, over rows where both are finite."""
    names = sorted(columns)
    values = expr(
        "array("
        + ", ".join(
            f"coalesce(double({quoted(name)}), double('NaN'))" for name in names
        )
        + ")"
    )
    summary = Blocks(df, x=values).fold(_pairwise_moments, _merge_pairwise)
    n, _, sum_squares, scatter, cross_products, mins, maxs = summary or np.zeros(
        (7, len(names), len(names))
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        cross_products = np.where(n > 0, cross_products, np.nan)
        covariance = np.where(n > 1, scatter / (n - 1), np.nan)
        both_vary = (mins < maxs) & (mins < maxs).T
        correlation = np.where(
            both_vary, scatter / np.sqrt(sum_squares * sum_squares.T), np.nan
        ).clip(-1, 1)
    return create_literal_table(
        df.sparkSession,
        (
            (
                names[i],
                names[j],
                int(n[i, j]),
                cross_products[i, j],
                covariance[i, j],
                correlation[i, j],
            )
            for i, j in combinations_with_replacement(range(len(names)), 2)
        ),
        "column_a string, column_b string, n bigint, cross_product double, covariance double, correlation double",
    )
