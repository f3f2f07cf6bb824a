"""Row numbers, running totals, exact quantiles and top-k rows for groups of any size.

A window function sorts each group in a single task. These operators use range partitioning instead, which
spreads a large group across multiple tasks. Each sorted partition is processed independently and then
adjusted by offsets from the preceding partitions, held in a summary with one row per group and partition.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from statloom.functions import ColumnOrName, as_column
from statloom.numerics.arrow import factorize_rows
from statloom.operators.aggregates import summarize
from statloom.operators.joins import inner_join
from statloom.session import checkpoint

PARTITION_COLUMNS = ("_table", "_slice", "_row")


def ascending(column: ColumnOrName) -> Column:
    """Return an ascending sort expression with nulls last."""
    return as_column(column).asc_nulls_last()


def descending(column: ColumnOrName) -> Column:
    """Return a descending sort expression with nulls last."""
    return as_column(column).desc_nulls_last()


def sort_keys(order: Sequence[ColumnOrName]) -> list[Column]:
    """Build sort expressions, treating plain column names as ascending with nulls last."""
    return [ascending(key) if isinstance(key, str) else key for key in order]


def sort(df: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Sort the rows, with nulls last for columns given by name."""
    return df.orderBy(*sort_keys(order))


def head(df: DataFrame, n: int, *order: ColumnOrName) -> DataFrame:
    """Return the first ``n`` rows in the given order."""
    return sort(df, *order).limit(n)


def range_partition_and_sort(
    df: DataFrame, order: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort the rows, adding ``_slice`` (partition ID), ``_row`` (row ID) and a constant ``_table``.

    Both IDs increase with the sort order. Ties are broken by source partition ID, so a heavily repeated value
    does not cause skew. Range boundaries are sampled; the checkpoint keeps them stable for all downstream reads.
    """
    return checkpoint(_range_partition(df, sort_keys([*by, *order])))


def _range_partition(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    partitioned_df = df.withColumn("_slice", spark_partition_id()).repartitionByRange(
        *keys, "_slice"
    )
    id_columns = {
        "_table": lit(0),
        "_slice": spark_partition_id(),
        "_row": monotonically_increasing_id(),
    }
    return partitioned_df.sortWithinPartitions(*keys).withColumns(id_columns)


def join_partition_summary(
    partitioned_df: DataFrame, summary_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join a summary with one row per group and partition. An ungrouped summary is small enough to broadcast."""
    return inner_join(
        partitioned_df,
        checkpoint(summary_df) if by else broadcast(summary_df),
        [*by, "_slice"],
    )


def row_number(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    name: str = "position",
    size: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers, globally or per group; ``size`` names an optional group size column."""
    return _add_row_numbers(
        range_partition_and_sort(df, order, by), by, name, size
    ).drop(*PARTITION_COLUMNS)


def with_global_and_group_row_numbers(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    by: Sequence[str],
    global_name: str,
    group_name: str,
    size: str | None = None,
) -> DataFrame:
    """Add global (``global_name``) and per-group (``group_name``) row numbers using a single global sort."""
    sorted_df = _range_partition(df, sort_keys(order)).sortWithinPartitions(*by, "_row")
    partitioned_df = checkpoint(
        sorted_df.withColumn("_group_row", monotonically_increasing_id())
    )
    numbered_df = _add_row_numbers(partitioned_df, (), global_name, size)
    joined_df = join_partition_summary(
        numbered_df, _partition_offsets(partitioned_df, "_group_row", by, None), by
    )
    return joined_df.withColumn(group_name, expr("_group_row + _offset")).drop(
        *PARTITION_COLUMNS, "_group_row", "_offset", "_size"
    )


def _add_row_numbers(
    partitioned_df: DataFrame, by: Sequence[str], name: str, size: str | None
) -> DataFrame:
    joined_df = join_partition_summary(
        partitioned_df, _partition_offsets(partitioned_df, "_row", by, size), by
    )
    return joined_df.withColumn(name, col("_row") + col("_offset")).drop(
        "_offset", "_size"
    )


def _partition_offsets(
    partitioned_df: DataFrame, row_id_col: str, by: Sequence[str], size: str | None
) -> DataFrame:
    """Compute the ``_offset`` from ``row_id_col`` to the row number, and the group size, per group and partition."""
    group_window = Window.partitionBy("_table", *by)
    stats_df = summarize(
        partitioned_df,
        ["_table", *by, "_slice"],
        _rows=count("*"),
        _last=F.max(row_id_col),
    )
    return stats_df.select(
        *by,
        "_slice",
        (F.sum("_rows").over(group_window.orderBy("_slice")) - col("_last")).alias(
            "_offset"
        ),
        F.sum("_rows").over(group_window).alias(size or "_size"),
    )


def equal_count_bins(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    bins: int,
    by: Sequence[str] = (),
    name: str = "bin",
    position_col: str = "position",
) -> DataFrame:
    """Number the rows and assign bins 1 to ``bins``, like ``ntile``: sizes differ by at most one, larger bins first."""
    numbered_df = row_number(df, order, by, position_col, size="_count")
    return numbered_df.withColumn(
        name, bin_for_position(position_col, "_count", bins)
    ).drop("_count")


def bin_for_position(position_col: str, count_col: str, bins: int) -> Column:
    """Return the :func:`equal_count_bins` bin for a 1-based row position and total row count."""
    base_size = f"(`{count_col}` div {bins})"
    remainder = f"(`{count_col}` % {bins})"
    index = f"(`{position_col}` - 1)"
    bin_index = f"if({index} < {remainder} * ({base_size} + 1), {index} div ({base_size} + 1), ({index} - {remainder}) div {base_size})"
    return expr(f"int({bin_index} + 1)")


def running_totals(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum ``<column>_through`` and the group total ``<column>_total``.

    Integers are summed as longs and other numbers as doubles. The rows are shuffled and sorted only once.
    """
    partitioned_df = checkpoint(
        _running_sums_within_partitions(
            _range_partition(df, sort_keys([*by, *order])), columns, by
        )
    )
    group_window = Window.partitionBy("_table", *by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums_df = summarize(
        partitioned_df,
        ["_table", *by, "_slice"],
        **{name: F.sum(name) for name in columns},
    )
    offsets_df = sums_df.select(
        *by,
        "_slice",
        *(
            zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}_before")
            for name in columns
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in columns),
    )
    running_sums = {
        f"{name}_through": col(f"_{name}_before") + col(f"{name}_through")
        for name in columns
    }
    totals_df = join_partition_summary(partitioned_df, offsets_df, by).withColumns(
        running_sums
    )
    return totals_df.drop(*PARTITION_COLUMNS, *(f"_{name}_before" for name in columns))


def _running_sums_within_partitions(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add ``<column>_through`` per group and partition, streaming the sorted rows to avoid a window's extra shuffle."""
    dtypes = {
        name: "long" if isinstance(df.schema[name].dataType, IntegralType) else "double"
        for name in columns
    }
    input_df = df.withColumns(
        {
            f"{name}_through": zeroifnull(name).cast(dtype)
            for name, dtype in dtypes.items()
        }
    )
    sum_indices = [input_df.columns.index(f"{name}_through") for name in columns]

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Prepend the previous batch's last row so that its group's running sums continue across batches.
        previous_row: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*previous_row, batch])
            group_starts = (
                np.flatnonzero(np.diff(factorize_rows(*(rows[key] for key in by))[0]))
                + 1
                if by
                else []
            )
            for index in sum_indices:
                groups = np.split(rows.column(index).to_numpy(), group_starts)
                running_sums = pa.array(
                    np.concatenate([group.cumsum() for group in groups])
                )
                rows = rows.set_column(index, rows.field(index), running_sums)
            yield rows.slice(len(previous_row))
            previous_row = [rows.slice(len(rows) - 1)]

    return input_df.mapInArrow(accumulate, input_df.schema)


def cumulative_counts(
    df: DataFrame, value: str, by: Sequence[str] = (), largest_first: bool = False
) -> DataFrame:
    """Return cumulative counts of distinct non-null values: ``(*by, value, count, count_through, count_total)``."""
    counts_df = df.where(col(value).isNotNull()).groupBy(*by, value).count()
    return running_totals(
        counts_df, ["count"], [descending(value) if largest_first else value], by
    )


def value_at(value: str, index: Column) -> Column:
    """Build an aggregate over :func:`cumulative_counts` for the value at a 0-based index in sort order."""
    return F.min(when((index >= 0) & (col("count_through") > index), col(value)))


def quantile_at(value: str, probability: float) -> Column:
    """Build an aggregate over :func:`cumulative_counts` for the exact quantile, using linear interpolation."""
    index = probability * (col("count_total") - 1)
    lower = value_at(value, floor(index))
    upper = value_at(value, ceil(index))
    fraction = F.max(index % 1)
    return when(lower == upper, lower.cast("double")).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact named quantiles and the count ``n`` per group.

    Avoids Spark's ``percentile``, which holds an entire group in memory.
    """
    columns = {
        name: quantile_at(value, probability)
        for name, probability in probabilities.items()
    }
    return summarize(
        cumulative_counts(df, value, by), by, n=F.max("count_total"), **columns
    )


def rank(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    largest_first: bool = False,
    name: str = "place",
) -> DataFrame:
    """Add each row's 1-based rank within its group, with gaps after ties. Null values get a null rank."""
    rank_expr = (col("count_through") - col("count") + 1).alias(name)
    counts_df = df.groupBy(*by, value).count()
    cumulative_df = running_totals(
        counts_df, ["count"], [descending(value) if largest_first else value], by
    )
    ranked_df = inner_join(
        df, cumulative_df.select(*by, value, rank_expr), [*by, value]
    )
    return ranked_df.withColumn(name, when(col(value).isNotNull(), col(name)))


def first_k_per_group(
    df: DataFrame,
    k: int,
    order: Sequence[ColumnOrName],
    by: Sequence[str],
    name: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows per group with row numbers. Each task applies the limit before the shuffle."""
    row_num = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_keys(order)))
    return (
        (df if by else head(df, k, *order))
        .withColumn(name, row_num)
        .where(col(name) <= k)
    )


def top_k(
    df: DataFrame,
    value: str,
    k: int,
    by: Sequence[str] = (),
    largest: bool = True,
    name: str = "place",
) -> DataFrame:
    """Return the rows ranked in the top ``k`` of each group, including all ties, with their rank.

    The top values are computed first and joined back, so a large set of ties is never sorted in one task.
    This reads ``df`` twice, so checkpoint it if it is expensive to compute.
    """
    values_df = df.select(*by, value).where(col(value).isNotNull())
    top_values_df = first_k_per_group(
        values_df, k, [descending(value) if largest else value], by, name
    )
    ranks_df = checkpoint(summarize(top_values_df, [*by, value], **{name: F.min(name)}))
    return inner_join(df, ranks_df, [*by, value])
