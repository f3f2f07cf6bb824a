"""High-cardinality aggregations must be split across tasks even when the input file is small in bytes."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from statloom import session
from statloom.plans import competition, housing
from statloom.session import with_settings
from tests.llm.support import logged_events
from tests.support import assert_same_rows

ROWS_PER_TASK = 100


@pytest.fixture(scope="module")
def splittable(small, tmp_path_factory):
    """Rewrite each table of the small dataset as one Parquet file with many row groups."""
    output_dir = tmp_path_factory.mktemp("splittable")
    for path in Path(small.path).glob("*.parquet"):
        pq.write_table(
            pq.read_table(path), output_dir / path.name, row_group_size=ROWS_PER_TASK
        )
    return str(output_dir)


def max_aggregation_input_rows(events, row_threshold):
    """Return the maximum input rows per task across group-by stages that scan more than ``row_threshold`` rows."""
    task_rows_by_stage = {}
    for event in (
        json.loads(line) for line in events if b'"SparkListenerTaskEnd"' in line
    ):
        metrics = event["Task Metrics"]
        if (
            metrics["Peak Execution Memory"]
            and metrics["Shuffle Write Metrics"]["Shuffle Records Written"] > 1
        ):
            task_rows_by_stage.setdefault(event["Stage ID"], []).append(
                metrics["Input Metrics"]["Records Read"]
            )
    return max(
        max(task_rows)
        for task_rows in task_rows_by_stage.values()
        if sum(task_rows) > row_threshold
    )


@pytest.mark.parametrize(
    ("job", "source"),
    [
        (competition.daily_standings, "submission_lines"),
        (competition.leaderboard_grades, "submission_lines"),
        (competition.submission_validation, "submission_lines"),
        (housing.property_release_run, "structural_elem1"),
        (housing.structure_attributes, "structural_elem1"),
    ],
)
def test_tasks_are_sized_by_row_count(
    spark, small, splittable, monkeypatch, job, source
):
    num_rows = pq.read_metadata(f"{splittable}/{source}.parquet").num_rows
    expected = job(spark, small.path).toArrow()
    monkeypatch.setattr(
        session,
        "ROWS_PER_TASK",
        num_rows // max(2 * spark.sparkContext.defaultParallelism, 16),
    )
    with with_settings(spark, {"spark.sql.shuffle.partitions": "2"}), logged_events(
        spark
    ) as events:
        assert_same_rows(job(spark, splittable), expected)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert max_aggregation_input_rows(events, 0.9 * num_rows) < num_rows / 4


def max_buffered_rows(events):
    """Return the maximum number of rows read by any task that buffers rows in memory."""
    task_metrics = (
        json.loads(line)["Task Metrics"]
        for line in events
        if b'"SparkListenerTaskEnd"' in line
    )
    return max(
        metrics["Input Metrics"]["Records Read"]
        + metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
        if metrics["Peak Execution Memory"]
        and metrics["Shuffle Write Metrics"]["Shuffle Records Written"] > 1
    )


@pytest.mark.parametrize(
    "job",
    [
        competition.daily_standings,
        competition.leaderboard_grades,
        competition.submission_validation,
    ],
)
def test_single_large_row_group_is_processed_by_multiple_tasks(
    spark, small, monkeypatch, many_partitions, job
):
    metadata = pq.read_metadata(f"{small.path}/submission_lines.parquet")
    assert metadata.num_row_groups == 1
    expected = job(spark, small.path).toArrow()
    monkeypatch.setattr(
        session,
        "ROWS_PER_TASK",
        metadata.num_rows // max(2 * spark.sparkContext.defaultParallelism, 16),
    )
    with logged_events(spark) as events:
        assert_same_rows(job(spark, small.path), expected)
    assert max_buffered_rows(events) < metadata.num_rows / 4
