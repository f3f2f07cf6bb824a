"""End-to-end competition pipeline, from input tables to submission file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit, transform, xxhash64

from statloom.evaluation.regression import mean_squared_error
from statloom.features.scaling import fit_scaler
from statloom.functions.draws import uniform
from statloom.functions.numeric import clamp, is_finite
from statloom.models.effects import fit_group_effects
from statloom.models.means import fit_group_mean_model, fit_mean_model
from statloom.operators.aggregates import summarize
from statloom.plans import DEFAULT_SEED, report_findings
from statloom.plans.competition.baselines import write_submission
from statloom.plans.schools.inputs import (
    EXAM_CATEGORIES,
    PASS_THRESHOLD,
    SCORE,
    TEST_SPLITS,
    get_numeric_covariates,
    read_schools_with_districts,
    scores,
)
from statloom.session import checkpoint, new_run_dir

GROUPS = (*EXAM_CATEGORIES, "district", "school", "school_exam")
HOLDOUT_FRACTION = 0.1
# Clip covariates to this many standard deviations so that funding outliers cannot distort the fit.
MAX_DEVIATIONS = 4.0


def build_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all assessments with group columns and ``features``, scaled and imputed using training statistics."""
    covariates_df = read_schools_with_districts(spark, data_dir)
    numeric_cols = ["n_students", *get_numeric_covariates(covariates_df)]
    df = scores(spark, data_dir).join(covariates_df, "school", "left")
    df = df.withColumn("trains", (col("split") == "train") & is_finite(SCORE))
    scaled_features = array(
        *map(fit_scaler(df.where("trains"), numeric_cols).scaled, numeric_cols)
    )
    derived_cols = {
        "features": transform(
            scaled_features, lambda value: clamp(value, -MAX_DEVIATIONS, MAX_DEVIATIONS)
        ),
        "school_exam": xxhash64("school", "assessment_name"),
    }
    return df.withColumns(derived_cols).select(
        "assessment_id", "split", "trains", SCORE, "county", *GROUPS, "features"
    )


def _fit_and_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    predictions_df = fit_group_effects(train_df, SCORE, "features", GROUPS).transform(
        test_df
    )
    return predictions_df.withColumn(
        "prediction", coalesce(clamp("prediction", 0.0, 100.0), lit(PASS_THRESHOLD))
    )


def proficiency_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict every test assessment from its exam, school and district, and write the submission."""
    run_dir = output_dir or new_run_dir(spark, "proficiency_forecast")
    features_df = checkpoint(build_feature_rows(spark, data_dir))
    train_df = features_df.where("trains")
    test_df = features_df.where(col("split").isin(*TEST_SPLITS))

    is_holdout = uniform(seed, "assessment_id") < HOLDOUT_FRACTION
    fit_df = train_df.where(~is_holdout)
    holdout_df = train_df.where(is_holdout)
    baseline = fit_group_mean_model(
        fit_df, SCORE, ["county", *EXAM_CATEGORIES], fit_mean_model(fit_df, SCORE)
    )
    predictions = {
        "model": _fit_and_predict(fit_df, holdout_df),
        "county_mean": baseline.transform(holdout_df),
    }
    holdout_mse = {
        name: summarize(df, mse=mean_squared_error(SCORE)).first().mse
        for name, df in predictions.items()
    }
    report_findings(spark, run_dir, "held_out_mse", holdout_mse)

    submission_df = write_submission(_fit_and_predict(train_df, test_df), run_dir)
    id_counts_df = (
        submission_df.groupBy("assessment_id")
        .count()
        .join(test_df.select("assessment_id", "split"), "assessment_id", "full")
    )
    if n_invalid := id_counts_df.where(
        "count is distinct from 1 or split is null"
    ).count():
        raise RuntimeError(
            f"{n_invalid} ids are missing from the submission, repeated in it or not in the test set."
        )
    return submission_df.withColumnRenamed(SCORE, "prediction")
