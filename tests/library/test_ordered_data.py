"""Check that range-partitioned and chunked operators match window functions, even when groups span many partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lag,
    ntile,
    percentile,
    rank,
    row_number,
    when,
)

from statloom.operators import ordering, series
from tests.support import (
    assert_close,
    assert_same_rows,
    collect_as_pandas,
    make_dataframe,
    table,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows(spark):
    """Return skewed data with a hot key, a null key, a tiny group, null values and one value in a third of the rows."""
    return spark.range(0, 600, numPartitions=4).selectExpr(
        "id",
        "case when id < 3 then 'tiny' when id % 9 = 0 then null when id % 9 = 1 then 'small' else 'hot' end as g",
        "case when id % 3 = 2 then 5d when id % 50 = 0 then null else double(id * 7919 % 101) end as x",
    )


def test_hot_key_is_spread_across_range_partitions(spark):
    partitioned_df = ordering.range_partition_and_sort(
        spark.range(0, 4_000, numPartitions=8).selectExpr("id div 3999 as x"), ["x"]
    )
    assert (
        partitioned_df.groupBy("_slice").count().agg(F.max("count")).first()[0] <= 1_500
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_row_numbers_bins_ranks_and_totals_match_window_functions(rows, by):
    order = [ordering.descending("x"), "id"]
    group_window = Window.partitionBy(*by)
    ordered_window = group_window.orderBy(*order)
    expected = rows.select(
        "*", row_number().over(ordered_window), ntile(7).over(ordered_window)
    )
    assert_same_rows(ordering.equal_count_bins(rows, order, 7, by), expected)
    expected = rows.select(
        "*", F.sum("x").over(ordered_window), F.sum("x").over(group_window)
    )
    assert_same_rows(ordering.running_totals(rows, ["x"], order, by), expected)
    ranked_df = rows.withColumn(
        "place", when(col("x").isNotNull(), rank().over(group_window.orderBy(order[0])))
    )
    assert_same_rows(ordering.rank(rows, "x", by, largest_first=True), ranked_df)
    assert_same_rows(ordering.top_k(rows, "x", 5, by), ranked_df.where("place <= 5"))


def test_quantiles_are_exact(rows):
    probs = {"low": 0.0, "third": 1 / 3, "half": 0.5, "high": 1.0}
    expected = rows.groupBy("g").agg(
        count("x"), *(percentile("x", prob) for prob in probs.values())
    )
    assert_same_rows(ordering.quantiles(rows, "x", probs, ["g"]), expected)


def test_nulls_sort_last_in_both_directions(spark):
    df = table(spark, "x int", (None,), (1,), (2,))
    assert [row.x for row in ordering.sort(df, "x").collect()] == [1, 2, None]
    assert [
        row.x for row in ordering.head(df, 2, ordering.descending("x")).collect()
    ] == [2, 1]


@pytest.mark.parametrize("chunk_size", [None, 3, 40])
def test_row_windows_are_independent_of_chunk_boundaries(rows, chunk_size):
    rows = rows.fillna(0.0)
    window = Window.partitionBy("g").orderBy("id")
    window_kwargs = {
        "order": ["id"],
        "by": ["g"],
        "chunk": chunk_size and floor(col("id") / chunk_size),
    }
    lags = [lag("x", n).over(window) for n in range(4)]
    assert_same_rows(
        series.with_lags(rows, ["x"], [1, 3], **window_kwargs),
        rows.select("*", lags[1], lags[3]),
    )
    expected = rows.select("*", lags[0] - 2 * lags[1] + lags[2])
    assert_same_rows(
        series.with_difference(rows, "x", times=2, **window_kwargs), expected
    )
    smoothed = collect_as_pandas(
        series.with_rolling_median(rows, "x", 5, **window_kwargs)
    ).sort_values("id")
    assert len(smoothed) == 600
    for _, group in smoothed.groupby("g", dropna=False):
        assert_close(
            group.smoothed, group.x.rolling(5, center=True).median().bfill().ffill()
        )


def test_time_lags_require_exact_offset_match(rows):
    expected_lag = F.max("x").over(
        Window.partitionBy("g").orderBy("id").rangeBetween(-2, -2)
    )
    assert_same_rows(
        series.with_time_lags(rows, "x", col("id") - 300, {"earlier": 2}, ["g"]),
        rows.select("*", expected_lag),
    )


def test_interpolation_matches_numpy_within_observed_range(spark):
    rng = np.random.default_rng(0)
    x = np.sort(rng.choice(300, 12, replace=False))
    y = rng.normal(size=12)
    observed_df = make_dataframe(spark, x=x, y=y)
    grid = range(-10, 320, 2)
    expected = pd.Series(np.interp(grid, x, y, left=np.nan, right=np.nan), grid)
    resampled = collect_as_pandas(
        series.resample(observed_df, "x", "y", grid)
    ).sort_values("x")
    assert_close(resampled.y, expected)
    assert list(resampled.observed) == list(np.isin(grid, x))
    interpolated = collect_as_pandas(
        series.interpolate(
            observed_df, make_dataframe(spark, x=np.repeat(grid, 2)), "x", "y"
        )
    ).sort_values("x")
    assert_close(interpolated.y, np.repeat(expected, 2))
