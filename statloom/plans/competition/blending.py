"""Ensembles of the submissions that teams selected for final scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from statloom.functions.conditions import recode
from statloom.functions.numeric import is_finite
from statloom.models.ensembles import (
    STACKING_CONSTRAINTS,
    fit_fair_stacking,
    stack,
    vote,
)
from statloom.models.linear import with_response
from statloom.numerics.moments import Moments, moments_by_group_to_dict
from statloom.operators.aggregates import summarize
from statloom.plans.schools.inputs import (
    PASS_THRESHOLD,
    SCORE,
    TEST_SPLITS,
    read_labelled_scores,
    is_passing,
    scores,
)
from statloom.session import checkpoint
from statloom.sources.tables import collect_bounded, create_literal_table, read_table

MAX_STACKED_MODELS = 2_000
IS_LOW_INCOME = {"Low Income": True, "Not Low Income": False}


def _selected_submission_ids(submissions_df: DataFrame) -> DataFrame:
    return submissions_df.where("selected").select("submission_id").distinct()


def _deduplicate_predictions(submissions_df: DataFrame) -> DataFrame:
    """Return the maximum finite prediction per assessment and submission as ``value``."""
    return summarize(
        submissions_df.where(is_finite("prediction")),
        ["assessment_id", "submission_id"],
        value=F.max("prediction"),
    )


def _load_stacking_rows(
    spark: SparkSession, data_dir: str, max_uploads: int
) -> tuple[list[int], DataFrame]:
    """Return the sorted IDs of the selected submissions and the labelled test rows with ``values`` from all of them."""
    submissions_df = read_table(spark, data_dir, "submission_lines")
    selected_rows = collect_bounded(
        _selected_submission_ids(submissions_df), max_uploads, "picked uploads"
    )
    submission_ids = sorted(row.submission_id for row in selected_rows)
    ordered_values = sort_array(collect_list(struct("submission_id", "value")))["value"]
    wide_df = summarize(
        _deduplicate_predictions(
            submissions_df.where(col("submission_id").isin(submission_ids))
        ),
        ["assessment_id"],
        values=ordered_values,
    )
    complete_df = wide_df.where(size("values") == len(submission_ids))
    labelled_df = complete_df.join(
        read_labelled_scores(spark, data_dir, TEST_SPLITS), "assessment_id"
    )
    return submission_ids, labelled_df.select("split", "subgroup_name", SCORE, "values")


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble the selected submissions by mean and pass/fail majority vote for every test assessment."""
    submissions_df = read_table(spark, data_dir, "submission_lines")
    selected_df = checkpoint(_selected_submission_ids(submissions_df))
    predictions_df = _deduplicate_predictions(
        submissions_df.join(selected_df, "submission_id", "left_semi")
    )
    test_df = scores(spark, data_dir, TEST_SPLITS).select("assessment_id")
    votes_df = vote(predictions_df, "assessment_id", "value", PASS_THRESHOLD)
    return test_df.join(votes_df, "assessment_id", "left").fillna(
        0, ["n_models", "votes"]
    )


def stacking_weights(
    spark: SparkSession, data_dir: str, max_uploads: int = MAX_STACKED_MODELS
) -> DataFrame:
    """Fit unconstrained, non-negative and convex stacking weights on the public split; evaluate on the private split.

    Fitting stores a sum for every pair of selected submissions, so exceeding ``max_uploads`` raises an error.
    """
    submission_ids, stacking_df = _load_stacking_rows(spark, data_dir, max_uploads)
    moments_by_split = moments_by_group_to_dict(
        stacking_df, with_response("values", SCORE), "split"
    )
    public, private = (
        moments_by_split.get(split, Moments.empty(len(submission_ids) + 1))
        for split in TEST_SPLITS
    )
    blends = {
        variant: stack("values", public, variant)
        for variant in STACKING_CONSTRAINTS
        if public.n
    }
    return create_literal_table(
        spark,
        (
            (variant, submission_id, weight, blend.mse(public), blend.mse(private))
            for variant, blend in blends.items()
            for submission_id, weight in zip(submission_ids, blend.slopes)
        ),
        "variant string, submission_id bigint, weight double, public_mse double, private_mse double",
    )


def fair_stacking(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.0, 0.01, 0.1, 1.0),
    max_uploads: int = MAX_STACKED_MODELS,
) -> DataFrame:
    """Stack the selected submissions into a pass/fail classifier, penalising the score gap between income groups.

    Raises an error if more than ``max_uploads`` submissions are selected.
    """
    submission_ids, stacking_df = _load_stacking_rows(spark, data_dir, max_uploads)
    stacking_df = checkpoint(
        stacking_df.withColumn(
            "values", transform("values", lambda percent: percent / 100)
        )
    )
    is_low_income = recode("subgroup_name", IS_LOW_INCOME)
    biases, fits = fit_fair_stacking(
        stacking_df.where("split = 'public'"),
        is_passing(),
        "values",
        is_low_income,
        penalties,
        l2=0.001,
    )

    metric_exprs = []
    for fit in fits.values():
        prediction = (fit.model.score() > 0).cast("int")
        parity_gap = F.abs(
            avg(when(is_low_income, prediction)) - avg(when(~is_low_income, prediction))
        )
        metric_exprs.append(
            array(avg((prediction == is_passing().cast("int")).cast("int")), parity_gap)
        )
    private_metrics = (
        stacking_df.where("split = 'private'").agg(*metric_exprs).collect()[0]
        if fits
        else ()
    )
    return create_literal_table(
        spark,
        (
            (penalty, submission_id, bias, weight, fit.model.intercept, *metrics)
            for (penalty, fit), metrics in zip(fits.items(), private_metrics)
            for submission_id, bias, weight in zip(
                submission_ids, biases, fit.model.slopes
            )
        ),
        """penalty double, submission_id bigint, bias double, weight double, intercept double,
           accuracy double, parity_gap double""",
    )
