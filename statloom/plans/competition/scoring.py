"""Model evaluation jobs: regression, pass/fail classification and fairness metrics for each submission."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, when

from statloom.evaluation import classification
from statloom.evaluation.regression import regression_metrics
from statloom.functions.numeric import clamp, is_finite
from statloom.functions.probability import softplus
from statloom.models.calibration import compare_cost_thresholds, platt_scale
from statloom.operators.aggregates import summarize
from statloom.operators.joins import left_join
from statloom.plans.schools.inputs import (
    SCORE,
    TEST_SPLITS,
    read_labelled_scores,
    is_passing,
)
from statloom.sources.tables import read_table

SUBMISSION_KEY = ("submission_id",)
SCORE_BANDS = ("low", "middle", "high")


def load_scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join finite predictions to the test assessments that have a finite score, keeping duplicates."""
    predictions = read_table(spark, data_dir, "submission_lines").where(
        is_finite("prediction")
    )
    return predictions.join(
        read_labelled_scores(spark, data_dir, TEST_SPLITS), "assessment_id"
    )


def _score_band(score_col: str) -> Column:
    return (
        when(col(score_col) < 40, "low")
        .when(col(score_col) < 70, "middle")
        .otherwise("high")
    )


def subgroup_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten regression metrics per submission and student subgroup to detect systematic errors."""
    group_cols = [*SUBMISSION_KEY, "subgroup_name"]
    return regression_metrics(
        load_scored_predictions(spark, data_dir),
        SCORE,
        by=group_cols,
        quantile=0.9,
        huber_threshold=10.0,
        margin=5.0,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of predicted versus actual score bands for each submission."""
    return classification.confusion(
        load_scored_predictions(spark, data_dir),
        _score_band(SCORE),
        _score_band("prediction"),
        SCORE_BANDS,
        SUBMISSION_KEY,
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each submission as a pass/fail classifier, returning confusion counts and ten derived metrics."""
    return classification.classification_metrics(
        load_scored_predictions(spark, data_dir),
        is_passing(),
        is_passing("prediction"),
        SUBMISSION_KEY,
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full pass/fail ROC curve and AUC for each submission."""
    return classification.roc_curve(
        load_scored_predictions(spark, data_dir),
        is_passing(),
        "prediction",
        SUBMISSION_KEY,
    )


def calibration_scores(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compare predicted and observed pass rates per bin, treating predictions as pass probabilities in percent."""
    return classification.calibration_curve(
        load_scored_predictions(spark, data_dir),
        is_passing(),
        clamp("prediction", 0.0, 100.0),
        bins,
        SUBMISSION_KEY,
        certain=100.0,
    )


def fairness_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submission's demographic parity and equal opportunity gaps across student subgroups."""
    return classification.fairness_metrics(
        load_scored_predictions(spark, data_dir),
        is_passing(),
        is_passing("prediction"),
        "subgroup_name",
        SUBMISSION_KEY,
    )


def cost_threshold(
    spark: SparkSession,
    data_dir: str,
    false_positive_cost: int = 10,
    false_negative_cost: int = 2,
) -> DataFrame:
    """Select each submission's pass/fail decision threshold under asymmetric misclassification costs."""
    probability = clamp(col("prediction") / 100, 0.0, 1.0)
    return compare_cost_thresholds(
        load_scored_predictions(spark, data_dir),
        is_passing(),
        probability,
        false_positive_cost,
        false_negative_cost,
        SUBMISSION_KEY,
    )


def platt_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each submission's pass probabilities on the public split and compute log loss on the private split."""
    predictions = load_scored_predictions(spark, data_dir)
    coefficients = platt_scale(
        predictions.where("split = 'public'"),
        is_passing(),
        "prediction",
        SUBMISSION_KEY,
    )
    log_odds = expr("intercept + slope * prediction")
    loss = when(
        col("split") == "private",
        softplus(when(is_passing(), -log_odds).otherwise(log_odds)),
    )
    metrics = summarize(
        left_join(predictions, coefficients, SUBMISSION_KEY),
        coefficients.columns,
        private_log_loss=avg(loss),
    )
    return metrics.fillna(0, ["n_fit"])
