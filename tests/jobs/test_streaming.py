"""Streaming tests that deliver input in two rounds, deleting the last batch commit in between to force a replay."""

import numpy as np
import pyarrow.parquet as pq

from statloom.plans.weather.sql import LATEST_READINGS
from statloom.sources.tables import read_table
from statloom.streaming import leaderboard, scoring, weather
from statloom.streaming.sql import PUBLIC_SCORES
from statloom.streaming.upserts import UpsertTable
from tests.brute_force import least_squares, add_intercept
from tests.jobs.inputs import CORE, align_to_rows, scores
from tests.support import assert_close, assert_same_rows, collect_as_pandas, table


def run_stream_with_crash(data, table_name, base_dir, start_query, resend=False):
    rows = data.duck.table(table_name).to_arrow_table()
    input_dir = base_dir / "inbox"
    splits = np.array_split(np.random.default_rng(1).permutation(rows.num_rows), 3)
    input_dir.mkdir()
    for file_index in (0, 1):
        pq.write_table(
            rows.take(splits[file_index]), input_dir / f"{file_index}.parquet"
        )
    start_query(str(input_dir)).awaitTermination()
    for commit_file in ("1", ".1.crc"):
        (base_dir / "checkpoint/commits" / commit_file).unlink()
    pq.write_table(
        rows.take(np.r_[splits[2], splits[0]] if resend else splits[2]),
        input_dir / "2.parquet",
    )
    start_query(str(input_dir)).awaitTermination()


def test_streaming_readings_match_batch_result(spark, awkward, tmp_path):
    output_dir = str(tmp_path)
    run_stream_with_crash(
        awkward,
        "weather_responses",
        tmp_path,
        lambda input_dir: weather.maintain_readings(spark, input_dir, output_dir, 1),
        True,
    )
    awkward.check(weather.read_current_readings(spark, output_dir), LATEST_READINGS)
    malformed_sql = "select distinct * from weather_responses where try(json_type(body)) is distinct from 'ARRAY'"
    awkward.check(weather.read_quarantined_responses(spark, output_dir), malformed_sql)


def test_public_scores_deduplicate_submission_lines(spark, awkward, tmp_path):
    labels_df = read_table(spark, awkward.path, "school_scores")
    output_dir = str(tmp_path)

    def start_query(input_dir):
        return leaderboard.maintain_public_scores(
            spark, input_dir, labels_df, output_dir, files_per_batch=1
        )

    run_stream_with_crash(
        awkward, "submission_lines", tmp_path, start_query, resend=True
    )
    awkward.check(leaderboard.read_public_scores(spark, output_dir), PUBLIC_SCORES)


def test_saved_model_scores_each_test_assessment_exactly_once(spark, awkward, tmp_path):
    schools_df = read_table(spark, awkward.path, "school_covariates")
    output_dir = str(tmp_path)
    model_path = f"{tmp_path}/model.json"
    scoring.train_score_model(spark, awkward.path, model_path)
    run_stream_with_crash(
        awkward,
        "school_scores",
        tmp_path,
        lambda input_dir: scoring.score_assessments(
            spark, input_dir, schools_df, model_path, output_dir, 1
        ),
    )

    _, x, y = scores(awkward, "train")
    rows = awkward.query(
        "from school_scores left join school_covariates using (school) where split != 'train'"
    ).set_index("assessment_id")
    result = align_to_rows(
        collect_as_pandas(scoring.read_predictions(spark, output_dir)), rows
    )
    is_finite = np.isfinite(rows[CORE])
    assert list(result.n_imputed) == list((~is_finite).sum(axis=1))
    assert_close(
        result.prediction,
        add_intercept(np.where(is_finite, rows[CORE], x.mean(axis=0)))
        @ least_squares(x, y),
    )


def test_upserts_handle_snapshots_and_replayed_batches(spark, tmp_path):
    schema = "name string, version int, value string"
    upsert_table = UpsertTable(
        spark, str(tmp_path / "table"), schema, ("name",), snapshot_every=2
    )
    assert upsert_table.read().isEmpty()
    batches = [
        [("a", 2, "new"), ("b", 1, "first")],
        [("a", 1, "late")],
        [("c", 1, "only")],
        [("b", 2, "second")],
    ]
    for batch_id in (0, 1, 2, 2, 3):
        upsert_table.upsert(table(spark, schema, *batches[batch_id]), batch_id)
    assert_same_rows(
        upsert_table.read(), [("a", 2, "new"), ("b", 2, "second"), ("c", 1, "only")]
    )
    assert {path.split("/")[-2] for path in upsert_table.read().inputFiles()} == {
        "000000000002-snapshot",
        "000000000003-changes",
    }
