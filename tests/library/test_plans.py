"""Check physical plans for performance problems that would only appear at scale."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from statloom.operators import joins, ordering
from statloom.plans.housing import details, roll
from statloom.session import checkpoint, with_settings
from tests.support import assert_same_rows


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def saved_plans(monkeypatch, capsys):
    """Capture the physical plan of each DataFrame checkpointed by the ordering operators."""
    plans = []

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df, capsys))
        return checkpoint(df)

    monkeypatch.setattr(ordering, "checkpoint", checkpoint_spy)
    return plans


def test_running_totals_shuffle_input_once(spark, saved_plans, capsys):
    totals_df = ordering.running_totals(spark.range(100), ["id"], ["id"])
    plans = "".join([*saved_plans, get_physical_plan(totals_df, capsys)])
    # Ignore the shuffles on ``_table``, which only move one row per partition.
    assert re.findall(r"\bExchange (\w+)\((?!_table)", plans) == ["rangepartitioning"]


def test_running_totals_accumulate_across_arrow_batches(spark):
    df = spark.range(100).selectExpr("id", "id div 10 as g", "id / 4 as x")
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        totals_df = ordering.running_totals(df, ["id", "x"], ["id"], ["g"])
    sums = [
        total for g in range(10) for total in accumulate(range(10 * g, 10 * g + 10))
    ]
    assert_same_rows(
        totals_df.select("id", "id_through", "x_through"),
        [(i, n, n / 4) for i, n in enumerate(sums)],
    )


def test_global_and_group_row_numbers_use_one_global_sort(spark, saved_plans, capsys):
    numbered_df = ordering.with_global_and_group_row_numbers(
        spark.range(100).selectExpr("id", "id % 3 as g"), ["id"], ["g"], "a", "b"
    )
    assert (
        "".join([*saved_plans, get_physical_plan(numbered_df, capsys)]).count(
            "rangepartitioning"
        )
        == 1
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_without_losing_rows(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    left = spark.range(2_000).selectExpr("if(id < 100, nullif(id, 3), 0) as key", "id")
    right = spark.range(50).selectExpr("id as key", "-id as value")
    joined_df = joins.salted_lookup_join(left, right, "key", ["id"], 32, how)
    assert_same_rows(joined_df, left.join(right, "key", how))
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 700
    )


def test_published_details_use_three_shuffles_and_push_down_year_filter(
    spark, small, capsys
):
    accounts = roll.select_cohort(roll.homes(spark, small.path))
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        details.published_details(
            spark, small.path, accounts, [2016, 2017], "salt"
        ).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 3
    assert plan.count("In(yr, [2016,2017])") == len(details.SOURCES)
