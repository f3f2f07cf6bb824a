"""Null-safe joins, and a range join implemented as an equi-join.

Spark decides whether to broadcast a side from its size, which is known up front for a checkpointed table and measured
at runtime otherwise. Above the broadcast threshold, adaptive query execution splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from statloom.functions import all_of
from statloom.operators.columns import append_struct_fields
from statloom.session import checkpoint

SUFFIXES = ("_x", "_y")
MAX_BROADCAST_KEYS = 100_000
MAX_BROADCAST_KEY_BYTES = 100


def _join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    if not on:
        raise ValueError("A join needs at least one key column.")
    overlapping = (set(left.columns) & set(right.columns)) - set(on)
    right_keys = {key: f"_right_{key}" for key in on}
    left = (
        left.withColumnsRenamed({name: name + suffixes[0] for name in overlapping})
        if overlapping
        else left
    )
    right = right.withColumnsRenamed(
        right_keys | {name: name + suffixes[1] for name in overlapping}
    )
    joined_df = left.join(
        right, all_of(col(a).eqNullSafe(col(b)) for a, b in right_keys.items()), how
    )
    if how == "full":
        joined_df = joined_df.withColumns(
            {a: coalesce(a, b) for a, b in right_keys.items()}
        )
    return joined_df.drop(*right_keys.values())


def inner_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Perform a null-safe inner join, adding ``suffixes`` to overlapping non-key columns."""
    return _join(left, right, on, "inner", suffixes)


def left_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = SUFFIXES,
) -> DataFrame:
    """Perform a null-safe left outer join."""
    return _join(left, right, on, "left", suffixes)


def full_join(tables: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Perform a null-safe full outer join of any number of tables, coalescing the join keys."""
    return reduce(lambda left, right: _join(left, right, on, "full"), tables)


def skewed_lookup_join(
    left: DataFrame, right: DataFrame, key: str, frequency: Column | str
) -> DataFrame:
    """Inner join to a lookup table of unique string keys, where a few hot keys (e.g. common words) match most rows.

    A bounded number of short keys with the highest ``frequency`` in ``right`` are broadcast, so only rows with other
    keys are shuffled. Both tables are read twice and should be materialised.
    """
    short_keys_df = right.where(octet_length(key) <= MAX_BROADCAST_KEY_BYTES)
    hot_keys_df = checkpoint(
        short_keys_df.orderBy(desc(frequency), key).limit(MAX_BROADCAST_KEYS)
    )
    remaining_df = left.join(broadcast(hot_keys_df.select(key)), key, "left_anti")
    return left.join(broadcast(hot_keys_df), key).unionByName(
        remaining_df.join(right, key)
    )


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the left rows whose join key exists in ``right``, without duplicating them."""
    return _join(left, right.select(*on).distinct(), on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the left rows whose join key does not exist in ``right``."""
    return _join(left, right.select(*on).distinct(), on, "left_anti")


def join_group_values(
    df: DataFrame, group_values_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join per-group values onto each row. If ``by`` is empty, the single row is added via a scalar subquery."""
    if by:
        return left_join(df, group_values_df, by)
    global_values = group_values_df.select(struct(*group_values_df.columns)).scalar()
    return append_struct_fields(df, global_values)


def expand_grid(df: DataFrame, **axes: Sequence[Any]) -> DataFrame:
    """Repeat each row for every combination of the listed parameter values, without a join or a shuffle."""
    for name, values in axes.items():
        is_nonempty_range = isinstance(values, range) and len(values) > 0
        values_array = (
            sequence(*map(lit, (values[0], values[-1], values.step)))
            if is_nonempty_range
            else lit(list(values))
        )
        df = df.withColumn(name, explode(values_array))
    return df


class Band(NamedTuple):
    """A closed interval over the right table's columns. ``width`` is its typical width, used as the bin size."""

    low: Column
    high: Column
    width: float


def band_join(
    left: DataFrame, right: DataFrame, bands: Mapping[str, Band], how: str = "inner"
) -> DataFrame:
    """Range join rows whose left columns all fall within the right row's bands. ``how`` is "inner" or "left".

    Each dimension is binned by the band's width, and each right row is exploded into every bin it overlaps.
    This replaces a nested loop join with an equi-join on bins, in which each pair of rows matches at most once.
    """
    conditions, bin_columns = [], []
    for name, band in bands.items():
        left_bin = f"_left_bin_{name}"
        right_bin = f"_right_bin_{name}"
        overlapping_bins = sequence(
            floor(band.low / band.width), floor(band.high / band.width)
        )
        left = left.withColumn(left_bin, floor(col(name) / band.width))
        right = right.withColumn(right_bin, explode(overlapping_bins))
        conditions += [
            col(left_bin) == col(right_bin),
            col(name).between(band.low, band.high),
        ]
        bin_columns += [left_bin, right_bin]
    return left.join(right, all_of(conditions), how).drop(*bin_columns)


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    row_key: str,
    rows_per_shard: int,
    name: str = "shard",
) -> tuple[DataFrame, DataFrame]:
    """Salt both sides of a join or cogroup whose cost per key is superlinear in its row count.

    Each key's left rows are hashed into shards of about ``rows_per_shard`` rows and its right rows are replicated to
    every shard, so each pair still matches exactly once on ``(*on, name)``. Non-skewed keys use a single shard.
    """
    hot_keys_df = (
        left.groupBy(*on)
        .agg(ceil(count("*") / rows_per_shard).alias("_shards"))
        .where("_shards > 1")
    )
    n_hot_keys = hot_keys_df.count()
    if not n_hot_keys:
        return left.withColumn(name, lit(0)), right.withColumn(name, lit(0))
    hot_keys_df = (
        broadcast(hot_keys_df) if n_hot_keys <= MAX_BROADCAST_KEYS else hot_keys_df
    )
    n_shards = coalesce("_shards", lit(1))
    salted_df = left_join(left, hot_keys_df, on).withColumn(
        name, pmod(xxhash64(row_key), n_shards)
    )
    replicated_df = left_join(right, hot_keys_df, on).withColumn(
        name, explode(sequence(lit(0), n_shards - 1))
    )
    return salted_df.drop("_shards"), replicated_df.drop("_shards")


def salted_lookup_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    n_salts: int,
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow lookup table when hot keys cannot be identified in advance, as in a stream.

    A lookup table of up to ``MAX_BROADCAST_KEYS`` rows is broadcast. A larger one is replicated ``n_salts`` times, and
    the left rows are salted with a hash of ``salt_columns``. ``how`` is "inner" or "left", and null keys
    never match.
    """
    if right.count() <= MAX_BROADCAST_KEYS:
        return left.join(broadcast(right), key, how)
    salted_df = left.withColumn("_salt", pmod(F.hash(*salt_columns), lit(n_salts)))
    # Force a sort-merge join: the planner's size estimate ignores the replication, so it could wrongly broadcast.
    return salted_df.join(
        expand_grid(right, _salt=range(n_salts)).hint("merge"), [key, "_salt"], how
    ).drop("_salt")
