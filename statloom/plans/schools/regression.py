"""Linear models of scores and staffing: estimation, diagnostics, regularisation and feature selection."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull

from statloom.evaluation import explanation
from statloom.evaluation.tuning import (
    select_best_trial,
    cross_validate_moments,
    polynomial_curve,
    ridge_curve,
)
from statloom.features.scaling import standardize
from statloom.functions.draws import md5_hash32
from statloom.functions.numeric import (
    clamp,
    positive_part,
    ridge_shrink,
    soft_threshold,
)
from statloom.models import penalized
from statloom.models.descent import DescentSchedule, gradient_descent_from_moments
from statloom.models.linear import fit_least_squares
from statloom.models.means import shrink_group_means
from statloom.numerics.moments import Moments, moments
from statloom.operators.columns import keep_finite, resolve_selectors, starts_with
from statloom.plans import DEFAULT_SEED
from statloom.plans.schools.inputs import (
    CORE_FEATURES,
    GRADES,
    SCORE,
    read_labelled_scores,
    read_schools,
    read_schools_with_districts,
    read_scores_with_features,
    read_train_test,
)
from statloom.session import checkpoint
from statloom.sources.tables import create_literal_table

SUBSET_CANDIDATES = (
    "n_pupils",
    "percent_economically_disadvantaged",
    "percent_homeless",
    "local_funding_per_pupil",
    *CORE_FEATURES,
)
LASSO_FEATURES = (
    "n_pupils",
    "percent_male",
    "percent_homeless",
    "percent_economically_disadvantaged",
    *CORE_FEATURES,
)
OUTCOME_FEATURES = ("n_pupils", "percent_homeless", *CORE_FEATURES)
OUTCOMES = ("percent_diploma", "percent_still_enrolled", "percent_dropout")


def _compute_training_moments(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> Moments:
    return moments(
        read_scores_with_features(spark, data_dir, features, ["train"]),
        [*features, SCORE],
    )


def shrunk_school_means(
    spark: SparkSession, data_dir: str, strength: float = 5.0
) -> DataFrame:
    """Estimate school effects on scores with variance-based, positive-part, soft-threshold and ridge shrinkage."""
    effects = shrink_group_means(
        read_labelled_scores(spark, data_dir, ["train"]), SCORE, ["school"]
    )
    return effects.withColumns(
        {
            "estimate": clamp("estimate", 0.0, 100.0),
            "positive_effect": positive_part("effect"),
            "soft_effect": soft_threshold("effect", strength),
            "ridge_effect": ridge_shrink("effect", strength / col("n")),
        }
    )


def ols_wls_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scores by OLS and by WLS weighted by student count, and return coefficients with standard errors."""
    train_df = read_scores_with_features(spark, data_dir, CORE_FEATURES, ["train"])
    weights = {"ols": None, "wls": zeroifnull("n_students").cast("double")}
    fits = {
        name: fit_least_squares(train_df, SCORE, CORE_FEATURES, weight)
        for name, weight in weights.items()
    }
    rows = (
        (name, term, fit.moments.n, estimate if fit.moments.n else None, std_error)
        for name, fit in fits.items()
        for (term, estimate), std_error in zip(
            fit.model.coefficients.items(), fit.standard_errors()
        )
    )
    return create_literal_table(
        spark,
        rows,
        "model string, term string, n bigint, estimate double, std_error double",
    )


def ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OLS fitted value, residual and leverage for each training row."""
    train_df = read_scores_with_features(spark, data_dir, CORE_FEATURES, ["train"])
    diagnostics_df = fit_least_squares(train_df, SCORE, CORE_FEATURES).diagnostics(
        train_df, SCORE
    )
    return diagnostics_df.select("assessment_id", "fitted", "residual", "leverage")


def gradient_descent_trace(
    spark: SparkSession, data_dir: str, decay: float = 0.001, max_updates: int = 500
) -> DataFrame:
    """Fit scores on standardised features by gradient descent with weight decay, and record each iteration."""
    stats = _compute_training_moments(spark, data_dir, CORE_FEATURES).standardized(
        slice(-1)
    )
    trace = gradient_descent_from_moments(
        CORE_FEATURES, stats, DescentSchedule(decay=decay, max_updates=max_updates)
    )
    return create_literal_table(
        spark,
        (
            (index, loss, model.intercept, np.linalg.norm(model.slopes))
            for index, (model, loss) in enumerate(trace)
        ),
        "iteration int, loss double, intercept double, slope_norm double",
    )


def ridge_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ridge regression on all percentage covariates for 41 penalties, and flag the best on the public split."""
    features = resolve_selectors(read_schools(spark, data_dir), starts_with("percent_"))
    df = read_scores_with_features(spark, data_dir, features, ["train", "public"])
    scaled_features = [col(name) / 100 for name in features]
    penalties = [10 ** (-2 + index / 10) for index in range(41)]
    trials = ridge_curve(df, SCORE, scaled_features, col("split") == "train", penalties)
    best = select_best_trial(trials)
    return create_literal_table(
        spark,
        (
            (
                i,
                penalty,
                np.linalg.norm(model.slopes),
                train_mse,
                val_mse,
                val_mse - train_mse,
                trials[i] is best,
            )
            for i, (penalty, model, train_mse, val_mse) in enumerate(trials)
        ),
        """grid_index int, penalty double, slope_norm double, train_mse double, validation_mse double,
           gap double, is_best boolean""",
    )


def polynomial_degree_curve(
    spark: SparkSession, data_dir: str, max_degree: int = 6
) -> DataFrame:
    """Compare training and public-split MSE by degree for polynomials in free-lunch percentage and attendance."""
    features = CORE_FEATURES[:2]
    df = read_scores_with_features(spark, data_dir, features, ["train", "public"])
    trials = polynomial_curve(df, SCORE, features, col("split") == "train", max_degree)
    best = select_best_trial(trials)
    return create_literal_table(
        spark,
        (
            (
                t.setting,
                math.comb(len(features) + t.setting, t.setting),
                t.train_error,
                t.validation_error,
                t is best,
            )
            for t in trials
        ),
        "degree int, n_terms int, train_mse double, validation_mse double, is_best boolean",
    )


def subset_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features for each model size by best-subset, forward and backward stepwise selection."""
    stats = _compute_training_moments(spark, data_dir, SUBSET_CANDIDATES)
    rows = (
        (method, len(subset), ",".join(subset), rss)
        for method in ("best", "forward", "backward")
        for subset, rss in penalized.select_features(SUBSET_CANDIDATES, stats, method)
    )
    return create_literal_table(
        spark, rows, "method string, n_features int, features string, rss double"
    )


def elastic_net_path(
    spark: SparkSession,
    data_dir: str,
    penalties: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
) -> DataFrame:
    """Compute the lasso, elastic net and adaptive lasso regularisation paths on standardised features."""
    stats = _compute_training_moments(spark, data_dir, LASSO_FEATURES).standardized(
        slice(-1)
    )
    penalty_weights = {
        "lasso": (1.0, 0.0),
        "elastic_net": (0.5, 0.5),
        "weighted_lasso": (penalized.adaptive_lasso_weights(stats), 0.0),
    }
    models = {
        (name, penalty): penalized.elastic_net(
            LASSO_FEATURES, stats, penalty * l1, penalty * l2
        )
        for name, (l1, l2) in penalty_weights.items()
        for penalty in penalties
    }
    rows = (
        (*params, term, coef)
        for params, model in models.items()
        for term, coef in model.coefficients.items()
    )
    return create_literal_table(
        spark, rows, "model string, penalty double, term string, estimate double"
    )


def lasso_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Tune the lasso penalty by k-fold cross-validation on the standardised training set."""
    train_df = standardize(
        read_scores_with_features(spark, data_dir, LASSO_FEATURES, ["train"]),
        LASSO_FEATURES,
    )
    fit_fn = partial(penalized.elastic_net, LASSO_FEATURES)
    fold_id = md5_hash32("assessment_id") % folds
    trials = cross_validate_moments(
        fit_fn, np.geomspace(10, 0.001, 25), train_df, SCORE, LASSO_FEATURES, fold_id
    )
    best = select_best_trial(trials)
    return create_literal_table(
        spark,
        (
            (
                t.setting,
                t.model and np.count_nonzero(t.model.slopes),
                t.train_error,
                t.validation_error,
                t is best,
            )
            for t in trials
        ),
        "penalty double, n_features int, train_mse double, cv_mse double, is_best boolean",
    )


def group_lasso(
    spark: SparkSession, data_dir: str, penalties: Sequence[float] = (0.01, 0.1, 0.5)
) -> DataFrame:
    """Fit three graduation outcomes jointly with a group lasso that selects a shared, sparse set of features."""
    columns = [*OUTCOME_FEATURES, *OUTCOMES]
    stats = moments(
        keep_finite(read_schools_with_districts(spark, data_dir), columns), columns
    ).standardized()
    rows = (
        (penalty, feature, response, estimate)
        for penalty in penalties
        for response, model in zip(
            OUTCOMES, penalized.group_lasso(OUTCOME_FEATURES, stats, penalty)
        )
        for feature, estimate in zip(OUTCOME_FEATURES, model.slopes)
    )
    return create_literal_table(
        spark, rows, "penalty double, feature string, response string, estimate double"
    )


def difference_penalty_fits(
    spark: SparkSession,
    data_dir: str,
    ridge_penalty: float = 100.0,
    lasso_penalty: float = 1.0,
) -> DataFrame:
    """Estimate teachers per pupil by grade, with ridge and lasso penalties on differences between adjacent grades."""
    columns = [*GRADES, "number_of_teachers"]
    stats = moments(read_schools(spark, data_dir, columns), columns)
    estimators = {
        "ridge": (penalized.ridge, ridge_penalty * stats.n),
        "lasso": (penalized.fused_lasso, lasso_penalty * stats.n),
    }
    rows = (
        (name, order, term, estimate)
        for name, (fit_fn, penalty) in estimators.items()
        for order in (1, 2)
        for term, estimate in fit_fn(
            GRADES, stats, penalty, penalized.difference_matrix(len(GRADES), order)
        ).coefficients.items()
    )
    return create_literal_table(
        spark, rows, "model string, diff_order int, term string, estimate double"
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, repeats: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank a linear model's features by the increase in public-split error when each feature is permuted."""
    train_df, test_df = read_train_test(spark, data_dir, CORE_FEATURES, test=["public"])
    model = fit_least_squares(train_df, SCORE, CORE_FEATURES)
    eval_df = checkpoint(test_df.select("assessment_id", SCORE, *CORE_FEATURES))
    return explanation.permutation_importance(
        model, eval_df, "assessment_id", SCORE, CORE_FEATURES, repeats, seed
    )
