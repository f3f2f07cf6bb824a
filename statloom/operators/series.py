"""Lags, rolling medians and interpolation for ordered series of any length.

Series are processed in chunks to distribute long ones across tasks. Callers may define chunks with an expression
that is non-decreasing in the sort order, such as a timestamp's month; otherwise range partitions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from statloom.operators.aggregates import summarize
from statloom.operators.ordering import (
    PARTITION_COLUMNS,
    join_partition_summary,
    sort_keys,
    range_partition_and_sort,
)
from statloom.operators.sets import bind_rows

CHUNK_SPANS = 30


def apply_chunked_window(
    df: DataFrame,
    window_fn: Callable[[DataFrame, WindowSpec], DataFrame],
    max_offset: int,
    order: Sequence[str],
    by: Sequence[str] = (),
    chunk: Column | None = None,
) -> DataFrame:
    """Apply a window function that reads at most ``max_offset`` rows in either direction; ``order`` must be unique.

    Interior rows are computed within their chunk. Only rows near a chunk boundary, along with the rows they
    depend on, are shuffled by series and computed in a second window.
    """
    if chunk is None:
        chunked_df = range_partition_and_sort(df, order, by)
    else:
        chunked_df = df.withColumns({"_table": lit(0), "_slice": chunk})
    chunk_window = Window.partitionBy(*by, "_slice").orderBy(*sort_keys(order))
    series_window = Window.partitionBy("_table", *by).orderBy(*sort_keys(order))

    def is_near_boundary(n_rows: int) -> Column:
        return (
            lag("_table", n_rows).over(chunk_window).isNull()
            | lead("_table", n_rows).over(chunk_window).isNull()
        )

    flagged_df = chunked_df.withColumns(
        {
            "_edge": is_near_boundary(max_offset),
            "_context": is_near_boundary(2 * max_offset),
        }
    )
    interior_df = window_fn(flagged_df, chunk_window).where("not _edge")
    boundary_df = window_fn(flagged_df.where("_context"), series_window).where("_edge")
    return interior_df.unionByName(boundary_df).drop(
        *PARTITION_COLUMNS, "_edge", "_context"
    )


def with_lags(
    df: DataFrame,
    columns: Sequence[str],
    offsets: Sequence[int],
    order: Sequence[str],
    by: Sequence[str] = (),
    chunk: Column | None = None,
) -> DataFrame:
    """Add a ``<column>_lag_<offset>`` column for each column and row offset."""

    def add_lags(chunk_df: DataFrame, window: WindowSpec) -> DataFrame:
        return chunk_df.withColumns(
            {
                f"{name}_lag_{n}": lag(name, n).over(window)
                for name in columns
                for n in offsets
            }
        )

    return apply_chunked_window(df, add_lags, max(map(abs, offsets)), order, by, chunk)


def with_difference(
    df: DataFrame,
    value: str,
    order: Sequence[str],
    by: Sequence[str] = (),
    times: int = 1,
    name: str = "difference",
    chunk: Column | None = None,
) -> DataFrame:
    """Add the difference of order ``times`` between consecutive rows."""

    def add_difference(chunk_df: DataFrame, window: WindowSpec) -> DataFrame:
        chunk_df = chunk_df.withColumn(name, col(value))
        for _ in range(times):
            chunk_df = chunk_df.withColumn(name, col(name) - lag(name).over(window))
        return chunk_df

    return apply_chunked_window(df, add_difference, times, order, by, chunk)


def with_time_lags(
    df: DataFrame,
    value: str,
    time_index: Column,
    offsets: Mapping[str, int],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add lagged values at exact offsets on an integer ``time_index``; missing time steps give null.

    Rows are chunked by time and replicated into the next chunk where needed, so only one shuffle is required.
    """
    max_offset = max(offsets.values())
    chunk_width = CHUNK_SPANS * max_offset
    source_chunk = floor(col("_tick") / chunk_width)
    target_chunks = sequence(
        source_chunk, floor((col("_tick") + max_offset) / chunk_width)
    )
    replicated_df = df.withColumn("_tick", time_index).withColumn(
        "_chunk", explode(target_chunks)
    )
    window = Window.partitionBy(*by, "_chunk").orderBy("_tick")
    lags = {
        name: F.max(value).over(window.rangeBetween(-offset, -offset))
        for name, offset in offsets.items()
    }
    return (
        replicated_df.withColumns(lags)
        .where(col("_chunk") == source_chunk)
        .drop("_tick", "_chunk")
    )


def with_rolling_median(
    df: DataFrame,
    value: str,
    width: int,
    order: Sequence[str],
    by: Sequence[str] = (),
    name: str = "smoothed",
    chunk: Column | None = None,
) -> DataFrame:
    """Add a centred rolling median over ``width`` non-null values; ``width`` must be odd.

    Both ends are padded with the median of the nearest full window. A series shorter than the window gets nulls.
    """
    if width < 3 or width % 2 == 0:
        raise ValueError("The width of a running median must be odd and at least 3.")
    radius = width // 2

    def add_median(chunk_df: DataFrame, window: WindowSpec) -> DataFrame:
        sorted_values = sort_array(
            array(*(lag(value, n).over(window) for n in range(-radius, radius + 1)))
        )
        median = when(col(name)[0].isNotNull(), col(name)[radius])
        fallbacks = (
            lag(name, sign * n).over(window)
            for n in range(1, radius + 1)
            for sign in (1, -1)
        )
        return (
            chunk_df.withColumn(name, sorted_values)
            .withColumn(name, median)
            .withColumn(name, coalesce(name, *fallbacks))
        )

    return apply_chunked_window(df, add_median, 2 * radius, order, by, chunk)


def _linear_interpolate(x: Column, start: Column, end: Column) -> Column:
    """Linearly interpolate the value at ``x`` between two ``(x, y)`` structs."""
    delta_y = try_divide(
        (end["y"] - start["y"]) * (x - start["x"]), end["x"] - start["x"]
    )
    return when(x == start["x"], start["y"]).otherwise(start["y"] + delta_y)


def resample(
    df: DataFrame,
    x: str,
    y: str,
    grid: range,
    by: Sequence[str] = (),
    chunk: Column | None = None,
) -> DataFrame:
    """Interpolate series with a unique integer ``x`` onto a regular grid: ``(*by, x, y, observed)``.

    Each known point generates the grid points up to the next one, so the grid itself is never shuffled.
    Outside the known range ``y`` is null.
    """

    def add_segment_bounds(chunk_df: DataFrame, window: WindowSpec) -> DataFrame:
        return chunk_df.withColumns(
            {
                "_end": lead("_start").over(window),
                "_first": lag(x).over(window).isNull(),
            }
        )

    def count_grid_points_before(position: Column) -> Column:
        return least(
            greatest(ceil((position - grid.start) / grid.step), lit(0)), lit(len(grid))
        )

    points_df = df.select(
        *by,
        x,
        struct(col(x).alias("x"), col(y).cast("double").alias("y")).alias("_start"),
    )
    start = col("_start")
    end = col("_end")
    position = col(x)
    start_index = when(col("_first"), 0).otherwise(count_grid_points_before(start["x"]))
    end_index = when(end.isNull(), len(grid)).otherwise(
        count_grid_points_before(end["x"])
    )
    return (
        apply_chunked_window(points_df, add_segment_bounds, 1, [x], by, chunk)
        .withColumn(
            x,
            explode(
                when(start_index < end_index, sequence(start_index, end_index - 1))
            ),
        )
        .withColumn(x, grid.start + position * grid.step)
        .select(
            *by,
            x,
            when(
                position >= start["x"], _linear_interpolate(position, start, end)
            ).alias(y),
            (position == start["x"]).alias("observed"),
        )
    )


def interpolate(
    known_df: DataFrame, query_df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Linearly interpolate ``y`` for each row of ``query_df``; ``y`` is null outside the range of the known points.

    Known points that share an ``x`` are averaged.
    """
    points_df = summarize(known_df.dropna(subset=[x, y]), [*by, x], _y=avg(y))
    points_df = points_df.select(
        *by, x, struct(col(x).alias("x"), col("_y").alias("y")).alias("_point")
    )
    partitioned_df = range_partition_and_sort(
        bind_rows(points_df, query_df), [x, "_point"], by
    )

    def get_adjacent_points(
        window: WindowSpec, order_col: str, last_col: str, first_col: str
    ) -> tuple[Column, Column]:
        return (
            F.max(last_col).over(
                window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.min(first_col).over(
                window.orderBy(desc(order_col)).rowsBetween(
                    Window.unboundedPreceding, -1
                )
            ),
        )

    bounds_df = summarize(
        partitioned_df,
        ["_table", *by, "_slice"],
        _last=F.max("_point"),
        _first=F.min("_point"),
    )
    prev_point, next_point = get_adjacent_points(
        Window.partitionBy("_table", *by), "_slice", "_last", "_first"
    )
    joined_df = join_partition_summary(
        partitioned_df,
        bounds_df.select(
            *by, "_slice", prev_point.alias("_start"), next_point.alias("_end")
        ),
        by,
    )
    prev_point, next_point = get_adjacent_points(
        Window.partitionBy(*by, "_slice"), "_row", "_point", "_point"
    )
    segments_df = joined_df.withColumns(
        {"_start": coalesce(prev_point, "_start"), "_end": coalesce(next_point, "_end")}
    )
    value = _linear_interpolate(col(x), col("_start"), col("_end"))
    return segments_df.where("_point is null").select(*query_df.columns, value.alias(y))
