"""Smooth non-linear regression of scores on school features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statloom.evaluation import explanation
from statloom.features.bases import fit_splines, polynomial_terms
from statloom.features.scaling import fit_scaler
from statloom.functions.conditions import recode
from statloom.models.additive import fit_additive
from statloom.models.kernel import fit_kernel_ridge, rbf_kernel
from statloom.models.linear import fit_basis_regressions
from statloom.models.local import fit_local_polynomial
from statloom.operators.columns import derive_columns
from statloom.operators.sets import bind_rows
from statloom.plans import DEFAULT_SEED
from statloom.plans.schools.inputs import (
    CORE_FEATURES,
    SCORE,
    is_passing,
    read_scores_with_features,
    read_train_test,
)

FREE_LUNCH = "percent_free_lunch"
EFFECT_NAMES = {
    FREE_LUNCH: "lunch_effect",
    "attendance_rate": "attendance_effect",
    "percent_with_disabilities": "disability_effect",
}


def partial_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's partial effect in a quadratic model, holding the other features at their medians."""
    train_df = read_scores_with_features(spark, data_dir, CORE_FEATURES, ["train"])
    (model,) = fit_basis_regressions(
        train_df, SCORE, [polynomial_terms(CORE_FEATURES, 2, interactions=False)]
    )
    x = col("feature_value")
    linear_coefs, quadratic_coefs = model.slopes.reshape(2, -1).tolist()
    contributions = {
        name: a * x + b * x * x
        for name, a, b in zip(CORE_FEATURES, linear_coefs, quadratic_coefs)
    }
    effects_df = explanation.partial_effects(model, train_df, CORE_FEATURES)
    return effects_df.withColumn("contribution", recode("feature", contributions))


def local_regression(
    spark: SparkSession, data_dir: str, span: float = 0.75
) -> DataFrame:
    """Fit a local quadratic regression of scores on free-lunch percentage, evaluated from 0 to 100 in steps of 5."""
    train_df = read_scores_with_features(spark, data_dir, [FREE_LUNCH], ["train"])
    fitted_df = fit_local_polynomial(
        train_df, SCORE, FREE_LUNCH, range(0, 101, 5), span=span
    )
    return fitted_df.selectExpr("int(at) as x_value", "bandwidth", "fitted")


def spline_regression(
    spark: SparkSession, data_dir: str, degrees_of_freedom: int = 5
) -> DataFrame:
    """Predict test-set scores from free-lunch percentage using natural and ordinary cubic splines with quantile knots."""
    train_df, test_df = read_train_test(spark, data_dir, [FREE_LUNCH])
    bases = fit_splines(
        train_df,
        [(FREE_LUNCH, degrees_of_freedom, is_natural) for is_natural in (True, False)],
    )
    natural_model, cubic_model = fit_basis_regressions(
        train_df, SCORE, [basis.columns(FREE_LUNCH) for basis in bases]
    )
    return test_df.select(
        "assessment_id",
        natural_model.score().alias("natural_fit"),
        cubic_model.score().alias("cubic_fit"),
    )


def additive_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit additive spline models (GAMs) for score and pass/fail, and return per-feature effects for each test row."""
    features = list(EFFECT_NAMES)
    train_df, test_df = read_train_test(spark, data_dir, features)
    effect_cols = [
        col(f"{feature}_effect").alias(name) for feature, name in EFFECT_NAMES.items()
    ]
    family_dfs = []
    for family, model in fit_additive(
        train_df, {"gaussian": SCORE, "binomial": is_passing()}, features
    ).items():
        predictions_df = derive_columns(
            model.transform(test_df), family=family, intercept=float(model.intercept)
        )
        family_dfs.append(
            predictions_df.select(
                "family", "assessment_id", "intercept", *effect_cols, "prediction"
            )
        )
    return bind_rows(*family_dfs)


def kernel_ridge(
    spark: SparkSession,
    data_dir: str,
    gamma: float = 0.05,
    penalty: float = 1.0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict test-set scores using kernel ridge regression with an RBF kernel on standardised features."""
    train_df, test_df = read_train_test(spark, data_dir, CORE_FEATURES)
    scaler = fit_scaler(train_df, CORE_FEATURES)
    model = fit_kernel_ridge(
        scaler.transform(train_df),
        SCORE,
        CORE_FEATURES,
        rbf_kernel(gamma),
        penalty,
        seed,
    )
    return model.transform(scaler.transform(test_df)).select(
        "assessment_id", col(SCORE).alias("actual"), "prediction"
    )
