"""Exact order statistics without sorting, used to compute knots, medians and bandwidths for models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

from statloom.numerics.blocks import Block, Blocks, elementwise_merge

BUCKET_BITS = 12


def _to_sortable_bits(values: np.ndarray) -> np.ndarray:
    """Encode doubles as unsigned integers with the same sort order."""
    bits = (np.asarray(values, np.float64) + 0.0).view(np.uint64)
    return np.where(bits >> 63 == 1, ~bits, bits | np.uint64(1 << 63))


def _bucket_stats(
    values: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket the values in ``[low, high]`` and return each bucket's count, minimum and maximum."""
    values = values[(values >= low) & (values <= high)]
    low_key, high_key = _to_sortable_bits([low, high]).tolist()
    shift = max((high_key - low_key).bit_length() - BUCKET_BITS, 0)
    bucket = ((_to_sortable_bits(values) - np.uint64(low_key)) >> shift).astype(int)
    mins = np.full(2**BUCKET_BITS, np.inf)
    maxs = np.full(2**BUCKET_BITS, -np.inf)
    np.minimum.at(mins, bucket, values)
    np.maximum.at(maxs, bucket, values)
    return np.bincount(bucket, minlength=2**BUCKET_BITS), mins, maxs


def order_statistics(
    blocks: Blocks,
    get_values: Callable[[Block], np.ndarray],
    get_ranks: Callable[[int], Sequence[int]],
) -> tuple[int, np.ndarray]:
    """Return the row count n and, for each column of ``get_values``, the values at zero-based ranks ``get_ranks(n)``.

    Each pass narrows the search range for each rank to one of 4,096 buckets, until a single value remains.
    This takes at most six passes, regardless of table size. An out-of-range rank yields NaN.
    """

    def compute_histograms(
        ranges: Sequence[tuple[int, float, float]] | None,
    ) -> list | None:
        def bucket_block(block: Block) -> list:
            values = get_values(block)
            full_ranges = (
                (column, -np.inf, np.inf) for column in range(values.shape[1])
            )
            return [
                _bucket_stats(values[:, column], low, high)
                for column, low, high in ranges or full_ranges
            ]

        return blocks.fold(
            bucket_block,
            elementwise_merge(
                lambda a, b: (
                    a[0] + b[0],
                    np.minimum(a[1], b[1]),
                    np.maximum(a[2], b[2]),
                )
            ),
        )

    if (initial_histograms := compute_histograms(None)) is None:
        return 0, np.empty((0, 0))
    n = int(initial_histograms[0][0].sum())
    ranks = get_ranks(n)
    results = np.full((len(initial_histograms), len(ranks)), np.nan)
    histograms = {
        (column, -np.inf, np.inf): histogram
        for column, histogram in enumerate(initial_histograms)
    }
    searches = [
        (span, result_index, rank)
        for span in histograms
        for result_index, rank in enumerate(ranks)
        if 0 <= rank < n
    ]
    while searches:
        next_searches = []
        for span, result_index, rank in searches:
            counts, mins, maxs = histograms[span]
            bucket = np.searchsorted(np.cumsum(counts), rank, side="right")
            rank -= counts[:bucket].sum()
            if mins[bucket] == maxs[bucket] or rank in (0, counts[bucket] - 1):
                results[span[0], result_index] = maxs[bucket] if rank else mins[bucket]
            else:
                next_searches.append(
                    ((span[0], mins[bucket], maxs[bucket]), result_index, rank)
                )
        if searches := next_searches:
            spans = sorted({span for span, _, _ in searches})
            histograms = dict(zip(spans, compute_histograms(spans)))
    return n, results


def block_quantiles(blocks: Blocks, probabilities: Sequence[float]) -> np.ndarray:
    """Return exact, linearly interpolated quantiles of the field ``x``, one row per column (none for empty input)."""
    probs = np.asarray(probabilities, np.float64)

    def get_bounding_ranks(n: int) -> list[int]:
        return (
            np.r_[np.floor(probs * (n - 1)), np.ceil(probs * (n - 1))]
            .astype(int)
            .tolist()
        )

    n, bounds = order_statistics(blocks, lambda block: block.x, get_bounding_ranks)
    if not n:
        return np.empty((0, len(probs)))
    lower, upper = np.hsplit(bounds, 2)
    return lower + (upper - lower) * (probs * (n - 1) % 1)


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Return exact quantiles of numeric columns with no missing values, keyed by name (empty for empty input)."""
    with Blocks(df, x=list(columns)) as blocks:
        return dict(zip(columns, block_quantiles(blocks, probabilities).tolist()))
