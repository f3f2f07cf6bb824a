"""Deterministic splitting, sampling and bootstrapping of DataFrames with a unique key."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    shiftright,
    shiftrightunsigned,
    stddev_samp,
    when,
    xxhash64,
)

from statloom.functions.conditions import case_when
from statloom.functions.draws import key_hash, poisson_weight, uniform
from statloom.operators.aggregates import summarize
from statloom.operators.joins import expand_grid

BITS_PER_PASS = 12
DRAW_BITS = 60


def _exact_sample_conditions(
    df: DataFrame, key: str, seed: int, get_sizes: Callable[[int], Sequence[int]]
) -> list[Column]:
    """Return a filter per size in ``get_sizes(row_count)`` that selects exactly that many rows by lowest key hash.

    Cutoffs are found by radix selection, 12 bits at a time: each pass counts the hashes just above each current
    cutoff in 4,096 buckets, then advances the cutoff past all buckets that fit within the sample size.
    Passes read only the key column and shuffle no input rows.
    """
    row_hash = shiftrightunsigned(key_hash(seed, key), 64 - DRAW_BITS)

    def count_by_bucket(candidates_df: DataFrame, shift: int) -> list[tuple[int, int]]:
        return sorted(
            candidates_df.groupBy(shiftright(row_hash, shift)).count().collect()
        )

    first_shift = DRAW_BITS - BITS_PER_PASS
    counts = count_by_bucket(df, first_shift)
    searches = [
        _advance(0, size, counts, first_shift)
        for size in get_sizes(sum(count for _, count in counts))
    ]
    for shift in range(first_shift - BITS_PER_PASS, -1, -BITS_PER_PASS):
        parent_shift = shift + BITS_PER_PASS
        if pending_buckets := [
            cutoff >> parent_shift for cutoff, remaining in searches if remaining
        ]:
            counts = count_by_bucket(
                df.where(shiftright(row_hash, parent_shift).isin(pending_buckets)),
                shift,
            )
            searches = [
                _advance(cutoff, remaining, counts, shift)
                for cutoff, remaining in searches
            ]
    if any(remaining for _, remaining in searches):
        raise ValueError(
            f"Exact sizes need a unique key, but rows tie on the hash of {key}."
        )
    return [row_hash < cutoff for cutoff, _ in searches]


def _advance(
    cutoff: int, remaining: int, counts: Sequence[tuple[int, int]], shift: int
) -> tuple[int, int]:
    """Advance the cutoff past buckets that fit in the remaining row count; return the new ``(cutoff, remaining)``."""
    for bucket, count in counts:
        if bucket << shift >= cutoff:
            if count > remaining:
                return bucket << shift if remaining else cutoff, remaining
            cutoff = (bucket + 1) << shift
            remaining = remaining - count
    return cutoff, 0


def split(
    df: DataFrame,
    key: str,
    fractions: Mapping[str, float],
    seed: int,
    exact: bool = True,
    name: str = "subset",
) -> DataFrame:
    """Assign each row to a random subset.

    In exact mode every subset but the last has floor(fraction * rows) rows and the last gets the remainder.
    Otherwise the sizes hold in expectation, no extra scan is needed, and each row is assigned independently.
    """
    if not math.isclose(sum(fractions.values()), 1) or min(fractions.values()) < 0:
        raise ValueError(
            "The fractions of a split must be non-negative and add up to 1."
        )
    *subsets, last_subset = fractions
    ratios = [
        Fraction(fractions[subset]).limit_denominator(10**9) for subset in subsets
    ]
    if exact:
        conditions = _exact_sample_conditions(
            df,
            key,
            seed,
            lambda n_rows: list(accumulate(int(ratio * n_rows) for ratio in ratios)),
        )
    else:
        conditions = [uniform(seed, key) < float(bound) for bound in accumulate(ratios)]
    return df.withColumn(name, case_when(zip(conditions, subsets), last_subset))


def sample_n(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or return all rows if there are fewer."""
    return df.where(_exact_sample_conditions(df, key, seed, lambda n_rows: [n])[0])


def bootstrap(
    df: DataFrame,
    key: str,
    statistic: Callable[[Column], Column],
    n_resamples: int,
    seed: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a statistic and its bootstrap standard error per group: ``(*by, n, estimate, std_error)``.

    ``statistic`` builds the aggregate from a frequency weight column. The weights are drawn from
    Poisson(1), so all resamples are aggregated in one pass without being materialized.
    """
    is_original = col("_resample") == 0
    weighted_df = (
        expand_grid(
            df.withColumn("_key", xxhash64(key)), _resample=range(n_resamples + 1)
        )
        .withColumn("_draw", uniform(seed, "_key", "_resample"))
        .withColumn(
            "_copies", when(is_original, 1).otherwise(poisson_weight(col("_draw")))
        )
    )
    estimates_df = summarize(
        weighted_df,
        [*by, "_resample"],
        _rows=F.sum("_copies"),
        _value=statistic(col("_copies")),
    )
    return summarize(
        estimates_df.where("_rows > 0"),
        by,
        n=F.max(when(is_original, col("_rows"))),
        estimate=F.max(when(is_original, col("_value"))),
        std_error=stddev_samp(when(~is_original, col("_value"))),
    )
