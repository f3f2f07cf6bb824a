"""Regression of scores on orthogonal features, where adding a feature leaves the earlier coefficients unchanged."""

from __future__ import annotations

import math
from dataclasses import asdict
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get

from statloom.features.bases import fit_orthogonal_polynomials
from statloom.features.scaling import fit_scaler
from statloom.functions.numeric import is_finite
from statloom.models.linear import (
    fit_principal_component_regressions,
    fit_least_squares,
)
from statloom.numerics.moments import Moments, moments_by_group_to_dict
from statloom.operators.joins import expand_grid
from statloom.plans import report_findings
from statloom.plans.schools.inputs import (
    SCORE,
    read_labelled_scores,
    get_numeric_covariates,
    read_schools,
    scores,
)
from statloom.session import checkpoint
from statloom.sources.tables import create_literal_table


def orthogonal_polynomial_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    x: str = "percent_free_lunch",
    degree: int = 5,
) -> DataFrame:
    """Fit and report an orthogonal polynomial basis, and return basis values and predictions by assessment and degree."""
    schools_df = read_schools(spark, data_dir, [x]).select("school", x)
    scores_df = checkpoint(
        scores(spark, data_dir)
        .join(schools_df, "school")
        .select("assessment_id", "split", SCORE, x)
    )
    train_df = scores_df.where((col("split") == "train") & is_finite(SCORE))
    polynomials = fit_orthogonal_polynomials(train_df, x, degree)
    report_findings(spark, output_dir, "polynomials", asdict(polynomials))
    basis_cols, prediction_cols = polynomials.columns(x), []
    if basis_cols:
        model = fit_least_squares(train_df, SCORE, basis_cols).model
        terms = (term * slope for term, slope in zip(basis_cols, model.slopes.tolist()))
        prediction_cols = [
            float(model.intercept) + partial_sum for partial_sum in accumulate(terms)
        ]
    cols_at_degree = (
        get(array(*terms).cast("array<double>"), col("degree") - 1)
        for terms in (basis_cols, prediction_cols)
    )
    result_df = expand_grid(scores_df, degree=range(1, degree + 1)).select(
        "assessment_id", "degree", *cols_at_degree
    )
    return result_df.toDF("assessment_id", "degree", "basis_value", "prediction")


def principal_component_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress scores on the leading principal components of the numeric school covariates.

    The number of components is selected on the public split and evaluated on the private split.
    """
    schools_df = read_schools(spark, data_dir)
    features = get_numeric_covariates(schools_df)
    scores_df = read_labelled_scores(spark, data_dir, ()).join(schools_df, "school")
    scaler = fit_scaler(scores_df.where("split = 'train'"), features)
    moments_by_split = moments_by_group_to_dict(
        scores_df, [*map(scaler.scaled, features), SCORE], "split"
    )
    train_moments, validation_moments, test_moments = (
        moments_by_split.get(split, Moments.empty(len(features) + 1))
        for split in ("train", "public", "private")
    )
    fits = fit_principal_component_regressions(features, train_moments)
    validation_errors = np.array([model.mse(validation_moments) for model, _ in fits])
    best_k = None if np.isnan(validation_errors).all() else validation_errors.argmin()
    return create_literal_table(
        spark,
        (
            (
                k,
                variance_share,
                model.mse(train_moments),
                error,
                k == best_k,
                model.mse(test_moments) if k == best_k else math.nan,
            )
            for k, ((model, variance_share), error) in enumerate(
                zip(fits, validation_errors)
            )
        ),
        """n_components int, variance_share double, train_mse double, validation_mse double,
           is_best boolean, test_mse double""",
    )
