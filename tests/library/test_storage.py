"""Tests for checkpoint directory cleanup and reader input validation."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import hour

from statloom.numerics.blocks import Block, Blocks
from statloom.operators import joins
from statloom.plans.schools.loading import load_scores
from statloom.plans.weather.readings import (
    RESPONSE_SCHEMA,
    flatten_readings,
    parse_responses,
)
from statloom.session import (
    checkpoint,
    keeps_only_result,
    release_checkpoints,
    scratch_scope,
    get_checkpoint_dir,
    with_settings,
)
from statloom.sources.delimited import read_csv
from statloom.streaming.upserts import UpsertTable
from tests.support import assert_same_rows, table


def count_scratch_tables(spark):
    return len(
        list(Path(get_checkpoint_dir(spark).removeprefix("file:")).glob("scratch-*"))
    )


def test_scratch_tables_do_not_accumulate_across_iterations(spark):
    initial_count = count_scratch_tables(spark)
    with Blocks(spark.range(10, numPartitions=1), y="id") as blocks:
        for _ in range(3):
            blocks.update(lambda block: Block(y=2 * block.y))
            assert count_scratch_tables(spark) == initial_count + 1
        assert blocks.fold(lambda block: block.y.sum()) == 8 * 45
    assert count_scratch_tables(spark) == initial_count


def test_cleanup_keeps_only_result_checkpoint_and_preserves_source_data(
    spark, tmp_path
):
    spark.range(3, numPartitions=1).write.parquet(path := str(tmp_path / "given"))
    initial_count = count_scratch_tables(spark)
    source_df = spark.read.parquet(path)
    result_df = keeps_only_result(
        lambda: checkpoint(checkpoint(source_df)).where("id > 0")
    )()
    with pytest.raises(KeyError), scratch_scope():
        raise KeyError(checkpoint(result_df))
    assert count_scratch_tables(spark) == initial_count + 1 and result_df.count() == 2
    release_checkpoints(result_df, result_df, source_df)
    assert count_scratch_tables(spark) == initial_count and source_df.count() == 3


def test_upsert_table_deletes_superseded_parts(spark, tmp_path):
    upsert_table = UpsertTable(
        spark, str(tmp_path), "key long, value long", ("key",), snapshot_every=2
    )
    for batch_id in range(5):
        upsert_table.upsert(
            table(spark, upsert_table.schema, (batch_id % 4, batch_id)), batch_id
        )
    assert sorted(int(part.name[:12]) for part in tmp_path.iterdir()) == [2, 3, 4]
    assert_same_rows(upsert_table.read(), [(0, 4), (1, 1), (2, 2), (3, 3)])


def test_skewed_join_matches_keys_beyond_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    vocabulary = [("the", 9), ("rare", 1), ("long" * 99, 20)]
    words_df = table(
        spark, "word string", *[("the",)] * 9, ("rare",), ("long" * 99,), ("unknown",)
    )
    joined_df = joins.skewed_lookup_join(
        words_df, table(spark, "word string, n int", *vocabulary), "word", "n"
    )
    assert_same_rows(joined_df, [("the", 9)] * 8 + vocabulary)


def test_readings_require_valid_json_arrays_and_decimal_numbers(spark):
    # All response bodies, valid and malformed, are synthetic.
    times = '["2024-02-01T00:00", "2024-02-01T01:00", "2024-02-01T02:00"]'
    hourly = f'{{"time": {times}, "temperature_2m": ["70F", 3.5, "0x1p3"]}}'
    valid = f'[{{"latitude": 1, "longitude": 2, "hourly": {hourly}}}]'
    bodies = [
        f" {valid}\n",
        "[]",
        f"{valid} [error 502]",
        valid * 2,
        f"{valid},{valid}",
        f"{valid}]",
        f"{valid},0] [x]",
        None,
    ]
    rows = [
        (response_id, datetime(2024, 2, 2), body)
        for response_id, body in enumerate(bodies)
    ]
    parsed_df = parse_responses(table(spark, RESPONSE_SCHEMA, *rows))
    assert_same_rows(
        parsed_df.where("locations is null").select("response_id"), zip(range(2, 8))
    )
    assert_same_rows(
        flatten_readings(parsed_df).select(
            "response_id", hour("reading_time"), "temperature"
        ),
        [(0, 1, 3.5)],
    )


def test_invalid_scores_are_quarantined_and_uncompressed_csv_is_splittable(
    spark, tmp_path
):
    header = "assessment_id,school,subgroup_name,assessment_name,n_students,percent_proficient,split\n"
    invalid_rows = [
        "a,s,NA,x,1,5,train",
        "b,s,g,x,1,70F,train",
        "c,s,g,x,1,101,train",
        "d,other,g,x,1,5,train",
    ]
    (path := tmp_path / "scores.csv").write_text(
        header
        + "\n".join([*invalid_rows, *(f"{n},s,g,x,1,5,train" for n in range(200))])
    )
    with with_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert (
            read_csv(
                spark, str(path), "school string", multiline=False
            ).rdd.getNumPartitions()
            > 1
        )
        load_scores(
            spark, str(path), table(spark, "school string", ("s",)), str(tmp_path)
        )
    problems = [
        "missing_name",
        "missing_target",
        "target_out_of_range",
        "unknown_school",
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("assessment_id", "problem"),
        zip("abcd", problems),
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scores").select("assessment_id"),
        zip(map(str, range(200))),
    )
