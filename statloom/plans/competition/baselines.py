"""Baseline submissions: the global mean, and the mean by county, subgroup and exam."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statloom.models.means import fit_group_mean_model, fit_mean_model
from statloom.plans import report_findings
from statloom.plans.schools.inputs import (
    EXAM_CATEGORIES,
    SCORE,
    TEST_SPLITS,
    read_schools,
    scores,
)
from statloom.session import new_run_dir
from statloom.sources.delimited import read_written_csv, write_csv


def predict_county_means(
    spark: SparkSession, data_dir: str, df: DataFrame
) -> DataFrame:
    """Add ``prediction``, dropping rows with an unknown school. Unseen groups fall back to the global training mean."""
    train_df = scores(spark, data_dir, ["train"])
    counties_df = read_schools(spark, data_dir).select("school", "county")
    model = fit_group_mean_model(
        train_df.join(counties_df, "school"),
        SCORE,
        ["county", *EXAM_CATEGORIES],
        fit_mean_model(train_df, SCORE),
    )
    return model.transform(df.join(counties_df, "school"))


def write_submission(predictions_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the submission CSV, then read it back and return its rows."""
    submission_df = predictions_df.select("assessment_id", "prediction").toDF(
        "ASSESSMENT_ID", SCORE.upper()
    )
    write_csv(submission_df, f"{output_dir}/submission")
    written_df = read_written_csv(
        submission_df.sparkSession,
        f"{output_dir}/submission",
        submission_df.schema,
        multiline=True,
    )
    return written_df.toDF("assessment_id", SCORE)


def state_mean_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the global training mean for every test assessment and write the submission."""
    test_df = scores(spark, data_dir, TEST_SPLITS)
    predictions_df = fit_mean_model(
        scores(spark, data_dir, ["train"]), SCORE
    ).transform(test_df)
    submission_df = write_submission(
        predictions_df, output_dir or new_run_dir(spark, "state_mean_submission")
    )
    if (n_written := submission_df.count()) != (n_expected := test_df.count()):
        raise RuntimeError(
            f"The submission has {n_written} rows, but the test set has {n_expected}."
        )
    return submission_df


def county_mean_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict test scores as the mean by county, subgroup and exam, write the submission and report row coverage."""
    run_dir = output_dir or new_run_dir(spark, "county_mean_submission")
    test_df = scores(spark, data_dir, TEST_SPLITS)
    submission_df = write_submission(
        predict_county_means(spark, data_dir, test_df), run_dir
    )
    n_written = submission_df.count()
    n_expected = test_df.count()
    report_findings(
        spark,
        run_dir,
        "coverage",
        {
            "test_rows": n_expected,
            "written_rows": n_written,
            "shortfall": n_expected - n_written,
        },
    )
    return submission_df
