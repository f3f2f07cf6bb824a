"""Grouped aggregations. All of them partially aggregate before the shuffle, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    flatten,
    floor,
    least,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from statloom.functions import ColumnOrName, as_column
from statloom.functions.numeric import is_finite
from statloom.operators.joins import join_group_values, expand_grid
from statloom.session import checkpoint


def summarize(df: DataFrame, by: Sequence[str] = (), **aggregates: Column) -> DataFrame:
    """Compute the named aggregates, returning one row per group, or a single row if ``by`` is empty."""
    return df.groupBy(*by).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )


def with_group_aggregates(
    df: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row. ``df`` is read twice, so checkpoint it if it is expensive to compute.

    A window would buffer entire groups, so the aggregates are computed first and joined back. If they are small
    enough to broadcast, the input rows are not shuffled.
    """
    aggregates_df = summarize(df, by, **aggregates)
    return join_group_values(df, checkpoint(aggregates_df) if by else aggregates_df, by)


def propagate_nulls(
    aggregate: Callable[[Column], Column], value: ColumnOrName
) -> Column:
    """Apply the aggregate, returning null if the group contains a null. Spark's aggregates skip nulls by default."""
    value = as_column(value)
    return when(count_if(value.isNull()) == 0, aggregate(value))


def n_distinct(value: ColumnOrName, relative_error: float | None = None) -> Column:
    """Count distinct values, including null. The count is approximate if ``relative_error`` is set."""
    count = (
        count_distinct(value)
        if relative_error is None
        else approx_count_distinct(value, relative_error)
    )
    return count + (F.count("*") > F.count(value)).cast("long")


def concat_by_group(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    sep: str = ", ",
    distinct: bool = False,
) -> DataFrame:
    """Concatenate each group's non-null strings in sorted order. Duplicates are counted first to reduce the shuffle."""
    counts_df = df.groupBy(*by, value).agg(F.count("*").cast("int").alias("_repeats"))
    entries = sort_array(collect_list(struct(value, "_repeats")))
    repeated = transform(
        entries,
        lambda entry: array_repeat(entry[value], 1 if distinct else entry["_repeats"]),
    )
    return counts_df.groupBy(*by).agg(array_join(flatten(repeated), sep).alias(value))


def concat_known_levels(
    value: Column, levels: Iterable[str], sep: str = ", ", distinct: bool = False
) -> Column:
    """Build an aggregate column like :func:`concat_by_group` for known levels, storing only a counter per level."""
    level_counts = {level: count_if(value == level) for level in sorted(set(levels))}
    repeated = (
        array_repeat(lit(level), (n > 0 if distinct else n).cast("int"))
        for level, n in level_counts.items()
    )
    return concat_ws(sep, *repeated)


def histogram(
    df: DataFrame, value: str, bins: int = 30, by: Sequence[str] = ()
) -> DataFrame:
    """Count finite values in equal-width bins shared by all groups, returning ``(*by, bin, bin_low, bin_high, n)``.

    Bins are numbered from 1, empty bins are included, and the maximum value falls in the last bin.
    """
    finite_df = df.where(is_finite(value))
    low, high = (
        float(bound or 0) for bound in finite_df.agg(F.min(value), F.max(value)).first()
    )
    bin_index = (
        floor(bins * (col(value) - low) / (high - low)) if high > low else lit(0)
    )
    counts_df = finite_df.groupBy(
        *by, least(bin_index + 1, lit(bins)).cast("int").alias("bin")
    ).count()
    groups_df = summarize(
        counts_df, by, _counts=map_from_entries(collect_list(struct("bin", "count")))
    )
    bin_number = col("bin")
    return expand_grid(groups_df, bin=range(1, bins + 1)).select(
        *by,
        bin_number,
        (low + (bin_number - 1) * (high - low) / bins).alias("bin_low"),
        (low + bin_number * (high - low) / bins).alias("bin_high"),
        coalesce(try_element_at("_counts", bin_number), lit(0)).alias("n"),
    )
