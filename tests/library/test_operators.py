import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from statloom.operators import aggregates, columns, joins, reshape, sampling, sets
from tests.support import assert_same_rows, make_dataframe, table


def test_overlapping_selectors_deduplicate_columns(spark):
    df = table(
        spark, "id string, `land.area` int, floor_area int, floors int", ("a", 1, 2, 3)
    )
    selected_df = columns.select(
        df, columns.ends_with("area"), columns.starts_with("floor"), "id"
    )
    assert selected_df.columns == ["land.area", "floor_area", "floors", "id"]
    assert columns.drop(
        df, columns.contains("area"), columns.of_type(StringType)
    ).columns == ["floors"]
    with pytest.raises(KeyError):
        columns.drop(df, "misspelt")


def test_rename_applies_templates_and_rejects_case_insensitive_collisions(spark):
    df = table(spark, "id int, a int, b int")
    assert columns.rename(
        df, {lambda field: field.name != "id": "{name}_2019"}
    ).columns == ["id", "a_2019", "b_2019"]
    with pytest.raises(ValueError, match="ambiguous"):
        columns.rename(df, {"a": "B"})


def test_derived_columns_can_reference_earlier_columns(spark):
    derived_df = columns.derive_columns(
        table(spark, "a int", (1,), (None,)), b=col("a") + 1, c=col("b") * 2, d="text"
    )
    doubled_df = columns.across(
        derived_df, "c", lambda value: 2 * value, "{name}_twice"
    )
    assert_same_rows(
        columns.filter_rows(doubled_df, col("a") > 0, col("d").rlike("x")),
        [(1, 2, 4, "text", 8)],
    )


def test_nan_counts_as_missing(spark):
    df = table(
        spark,
        "x double, y double",
        (math.nan, 1.0),
        (None, 2.0),
        (3.0, None),
        (4.0, 4.0),
    )
    assert_same_rows(columns.drop_nulls(df), [(4.0, 4.0)])
    assert_same_rows(columns.drop_nulls(df, "x"), [(3.0, None), (4.0, 4.0)])
    assert [row.x for row in columns.fill_nulls(df, {"x": col("y")}).collect()] == [
        1,
        2,
        3,
        4,
    ]


def test_invalid_casts_return_null(spark):
    df = table(
        spark,
        "n string, day string, code int",
        (" 3.7", "2024-05-19\t", 7),
        ("many", "soon", None),
    )
    cast_df = columns.cast(df, {"n": "int", "day": "date", "code": "string"})
    assert_same_rows(cast_df, [(3, date(2024, 5, 19), "7"), (None, None, None)])


def test_joins_are_null_safe(spark):
    left_df = table(spark, "k string, v int", ("a", 1), (None, 2), ("c", 3))
    right_df = table(
        spark, "k string, v int", ("a", 10), ("a", 11), (None, 20), ("d", 40)
    )
    matched = [("a", 1, 10), ("a", 1, 11), (None, 2, 20)]
    assert joins.inner_join(left_df, right_df, ["k"]).columns == ["k", "v_x", "v_y"]
    assert_same_rows(joins.inner_join(left_df, right_df, ["k"]), matched)
    assert_same_rows(
        joins.left_join(left_df, right_df, ["k"]), [*matched, ("c", 3, None)]
    )
    assert_same_rows(
        joins.full_join([left_df, right_df], ["k"]),
        [*matched, ("c", 3, None), ("d", None, 40)],
    )
    assert_same_rows(joins.semi_join(left_df, right_df, ["k"]), [("a", 1), (None, 2)])
    assert_same_rows(sets.except_rows(left_df, right_df, ["k"]), [("c", 3)])


def test_bind_rows_except_rows_and_bind_cols(spark):
    left_df = table(spark, "k int, x int", (1, 1), (2, 2), (2, 2))
    right_df = table(spark, "y int, k int", (5, 1))
    assert_same_rows(
        sets.bind_rows(left_df.limit(1), right_df), [(1, 1, None), (1, None, 5)]
    )
    assert_same_rows(sets.except_rows(left_df.select("k"), right_df), [(2,)])
    assert_same_rows(
        sets.bind_cols([left_df.distinct(), right_df], ["k"]), [(1, 1, 5), (2, 2, None)]
    )


def test_expand_grid_cross_joins_parameter_values(spark):
    expanded_df = joins.expand_grid(spark.range(2), size=range(5, 0, -3), name=["a"])
    assert_same_rows(
        expanded_df, [(row_id, size, "a") for row_id in (0, 1) for size in (5, 2)]
    )


def test_band_join_matches_range_join_without_nested_loop(spark):
    rng = np.random.default_rng(0)
    points_df = make_dataframe(spark, x=np.r_[rng.integers(-50, 50, 200) / 2, np.nan])
    bands_df = make_dataframe(
        spark, low=rng.integers(-25, 25, 12) * 1.0, size=rng.integers(-1, 6, 12) * 1.0
    )
    band = joins.Band(col("low"), col("low") + col("size"), 2.0)
    joined_df = joins.band_join(points_df, bands_df, {"x": band}, "left")
    assert_same_rows(
        joined_df,
        points_df.join(bands_df, col("x").between(band.low, band.high), "left"),
    )
    assert "NestedLoop" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_salting_splits_hot_key_and_preserves_join_result(spark):
    left_df = spark.range(90).selectExpr("id", "if(id < 60, 0, id) as k")
    right_df = spark.range(180).selectExpr("id as other", "id % 90 as k")
    salted_df, replicated_df = joins.salt_hot_keys(
        left_df, right_df, ["k"], "id", rows_per_shard=10
    )
    assert salted_df.select("shard").distinct().count() == 6
    assert_same_rows(
        salted_df.join(replicated_df, ["k", "shard"]).drop("shard"),
        left_df.join(right_df, "k"),
    )


def test_aggregates_can_count_or_propagate_nulls(spark):
    df = table(spark, "g string, x int", ("a", 1), ("a", None), (None, 2), (None, 2))
    summary_df = aggregates.summarize(
        df,
        ["g"],
        strict=aggregates.propagate_nulls(F.sum, "x"),
        exact=aggregates.n_distinct("x"),
        sketched=aggregates.n_distinct("x", 0.05),
    )
    assert_same_rows(summary_df, [("a", None, 2, 2), (None, 4, 1, 1)])
    assert_same_rows(
        aggregates.with_group_aggregates(df, ["g"], top=F.max("x")).select("top"),
        [(1,), (1,), (2,), (2,)],
    )
    assert_same_rows(
        aggregates.with_group_aggregates(df, total=F.sum("x")).select("total"),
        [(5,)] * 4,
    )


def test_concat_by_group_sorts_values_and_returns_empty_string_for_all_nulls(spark):
    df = table(
        spark, "g int, t string", (1, "b"), (1, "a"), (1, "b"), (1, None), (2, None)
    )
    assert_same_rows(
        aggregates.concat_by_group(df, "t", ["g"], "+"), [(1, "a+b+b"), (2, "")]
    )
    assert_same_rows(
        aggregates.concat_by_group(df, "t", ["g"], "+", distinct=True),
        [(1, "a+b"), (2, "")],
    )


def test_histogram_assigns_constant_column_to_first_bin(spark):
    histogram_df = aggregates.histogram(
        table(spark, "x double", (2.0,), (2.0,), (math.inf,)), "x", bins=2
    )
    assert_same_rows(histogram_df, [(1, 2.0, 2.0, 2), (2, 2.0, 2.0, 0)])


def test_pivot_wider_fills_absent_cells_and_preserves_nulls(spark):
    long_df = table(
        spark,
        "k int, name string, value bigint",
        (1, "a", 1),
        (1, "a", 2),
        (1, "b c", None),
        (2, None, 4),
    )
    wide_df = reshape.pivot_wider(long_df, ["k"], "name", "value", fill=0)
    assert wide_df.columns == ["k", "a", "b c", "null"]
    assert_same_rows(wide_df, [(1, 3, None, 0), (2, 0, 0, 4)])
    assert_same_rows(
        reshape.pivot_longer(wide_df.where("k = 1"), ["a", "b c"]),
        [(1, 0, "a", 3), (1, 0, "b c", None)],
    )


@pytest.mark.parametrize("size", [0, 1, 7, 100_003])
def test_splits_are_exact_and_independent_of_partitioning(spark, size):
    fractions = {"a": 0.29, "none": 0.0, "b": 0.71}
    first_df, second_df = (
        sampling.split(spark.range(size).repartition(n), "id", fractions, seed=3)
        for n in (1, 5)
    )
    assert (
        first_df.where("subset = 'a'").count() == size * 29 // 100
        and first_df.where("subset = 'none'").isEmpty()
    )
    assert first_df.exceptAll(second_df).isEmpty()


def test_inexact_split_approximates_fractions_and_varies_with_seed(spark):
    splits = (
        sampling.split(
            spark.range(10_000), "id", {"a": 0.5, "b": 0.5}, seed, exact=False
        )
        for seed in (1, 2)
    )
    first_df, second_df = (split_df.where("subset = 'a'") for split_df in splits)
    assert (
        abs(first_df.count() - 5_000) < 200
        and abs(first_df.intersect(second_df).count() - 2_500) < 200
    )


def test_sampling_rejects_duplicate_keys(spark):
    assert sampling.sample_n(spark.range(5), "id", 9, seed=1).count() == 5
    with pytest.raises(ValueError, match="unique key"):
        sampling.sample_n(spark.range(5).selectExpr("id div 9 as id"), "id", 2, seed=1)


def test_pivot_wider_enforces_max_columns(spark):
    df = spark.range(3).selectExpr("0 as key", "id as level", "id as value")
    assert reshape.pivot_wider(
        df, ["key"], "level", "value", max_columns=3
    ).columns == ["key", "0", "1", "2"]
    with pytest.raises(ValueError, match="more than 2"):
        reshape.pivot_wider(df, ["key"], "level", "value", max_columns=2)
