"""Hyperparameter tuning and model selection by validation error."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from statloom.features.bases import polynomial_terms
from statloom.features.scaling import fit_scaler
from statloom.functions import ColumnOrName, as_column
from statloom.models import Predictor
from statloom.models.glm import to_glm_fit
from statloom.models.linear import LinearModel, solve_triangular_factor, with_response
from statloom.models.penalized import ridge
from statloom.numerics import losses
from statloom.numerics.arrow import Features
from statloom.numerics.blocks import Block, Blocks
from statloom.numerics.moments import (
    Moments,
    moments_by_group_to_dict,
    triangular_factors,
)
from statloom.numerics.newton import NewtonSolver, Problem
from statloom.operators.sets import bind_rows
from statloom.sources.tables import create_literal_table


class Trial(NamedTuple):
    """A hyperparameter setting with its fitted model and errors. Undefined errors are NaN."""

    setting: Any
    model: Predictor | None
    train_error: float
    validation_error: float


def select_best_trial(trials: Sequence[Trial]) -> Trial | None:
    """Return the first trial with the lowest validation error, or None if no trial has a defined one."""
    valid_trials = [trial for trial in trials if not math.isnan(trial.validation_error)]
    return min(valid_trials, key=lambda trial: trial.validation_error, default=None)


def trials_to_dataframe(
    spark: SparkSession, trials: Sequence[Trial], schema: str
) -> DataFrame:
    """Convert trials to a DataFrame. ``schema`` defines the setting and two error columns; ``is_best`` is appended."""
    best = select_best_trial(trials)
    rows = (
        (trial.setting, trial.train_error, trial.validation_error, trial is best)
        for trial in trials
    )
    return create_literal_table(spark, rows, f"{schema}, is_best boolean")


def _compute_errors(scored_dfs: Sequence[DataFrame], error: Column) -> list[float]:
    """Evaluate the ``error`` aggregate on each DataFrame in a single job."""
    error_dfs = (
        df.agg(error.alias("error")).withColumn("index", lit(index))
        for index, df in enumerate(scored_dfs)
    )
    errors = {row["index"]: row["error"] for row in bind_rows(*error_dfs).collect()}
    return [
        math.nan if errors[index] is None else errors[index]
        for index in range(len(scored_dfs))
    ]


def validation_curve(
    fit: Callable[[DataFrame, Any], Predictor],
    settings: Sequence[Any],
    train: DataFrame,
    validation: DataFrame,
    error: Column,
) -> list[Trial]:
    """Fit a model per setting and evaluate the ``error`` aggregate of its ``prediction`` column on both splits."""
    models = [fit(train, setting) for setting in settings]
    errors = _compute_errors(
        [model.transform(df) for model in models for df in (train, validation)], error
    )
    return [Trial(*trial) for trial in zip(settings, models, errors[::2], errors[1::2])]


def cross_validate(
    fit: Callable[[DataFrame, Any], Predictor],
    settings: Sequence[Any],
    df: DataFrame,
    fold: Column,
    n_folds: int,
    error: Column,
) -> tuple[list[Trial], Predictor]:
    """Return each setting's mean errors over folds 0 to ``n_folds`` - 1, and the best model refitted on all rows."""
    curves = [
        validation_curve(fit, settings, df.where(fold != n), df.where(fold == n), error)
        for n in range(n_folds)
    ]
    mean_errors = np.nanmean(
        [[trial[2:] for trial in curve] for curve in curves], axis=0
    )
    trials = [
        Trial(setting, None, *errors)
        for setting, errors in zip(settings, mean_errors.tolist())
    ]
    return trials, fit(df, select_best_trial(trials).setting)


def ridge_curve(
    df: DataFrame,
    y: str,
    features: Sequence[ColumnOrName],
    is_train: Column,
    penalties: Sequence[float],
) -> list[Trial]:
    """Compute ridge training and validation MSE for every penalty in one pass, splitting rows on ``is_train``."""
    moments = moments_by_group_to_dict(df, with_response(features, y), is_train)
    train, validation = (
        moments.get(split, Moments.empty(len(features) + 1)) for split in (True, False)
    )
    models = (ridge(features, train, penalty) for penalty in penalties)
    return [
        Trial(penalty, model, model.mse(train), model.mse(validation))
        for penalty, model in zip(penalties, models)
    ]


def cross_validate_moments(
    fit: Callable[[Moments, Any], LinearModel],
    settings: Sequence[Any],
    df: DataFrame,
    y: str,
    features: Features,
    fold: Column,
) -> list[Trial]:
    """Cross-validate a model fitted from moments, such as ridge or lasso, in one pass for all settings and folds.

    Each trial holds the model fitted on all rows and the mean squared errors averaged over non-empty folds.
    """
    folds = list(
        moments_by_group_to_dict(df, with_response(features, y), fold).values()
    )
    if len(folds) < 2:
        return [Trial(setting, None, math.nan, math.nan) for setting in settings]
    train_moments = [
        Moments.of_parts(folds[:index] + folds[index + 1 :])
        for index in range(len(folds))
    ]
    trials = []
    for setting in settings:
        models = (fit(train, setting) for train in train_moments)
        errors = [
            (model.mse(train), model.mse(holdout))
            for model, train, holdout in zip(models, train_moments, folds)
        ]
        trials.append(
            Trial(
                setting, fit(Moments.of_parts(folds), setting), *np.mean(errors, axis=0)
            )
        )
    return trials


def polynomial_curve(
    df: DataFrame, y: str, features: Sequence[str], is_train: Column, max_degree: int
) -> list[Trial]:
    """Compute MSE by degree for polynomial regression with interactions, reusing one QR factor per split.

    The validation error is NaN for degrees at which the training matrix is rank deficient.
    """
    scaled_df = fit_scaler(df.where(is_train), features).transform(df)
    factors = triangular_factors(
        scaled_df, [lit(1.0), *polynomial_terms(features, max_degree), y], is_train
    )

    def compute_mse(split: bool, solution: np.ndarray) -> float:
        n, factor = factors[split]
        return np.sum((factor[:, : len(solution)] @ solution - factor[:, -1]) ** 2) / n

    def run_trial(degree: int) -> Trial:
        if True not in factors:
            return Trial(degree, None, math.nan, math.nan)
        solution, is_full_rank = solve_triangular_factor(
            factors[True][1], math.comb(len(features) + degree, degree)
        )
        evaluable = is_full_rank and False in factors
        return Trial(
            degree,
            None,
            compute_mse(True, solution),
            compute_mse(False, solution) if evaluable else math.nan,
        )

    return [run_trial(degree) for degree in range(1, max_degree + 1)]


def _exclude_fold(fold: Any) -> Callable:
    return lambda block: (block.group != fold, block.y)


def cross_validate_logistic(
    df: DataFrame,
    is_positive: ColumnOrName,
    features: Features,
    fold: Column,
    penalties: Sequence[float],
) -> list[Trial]:
    """For each ridge penalty, return the logistic model fitted on all rows and mean error rates over non-empty folds.

    All penalties and folds are solved in one batched Newton run, so hundreds of fits take about a dozen passes.
    """
    with Blocks(
        df, x=features, y=as_column(is_positive).cast("double"), group=fold
    ) as blocks:
        solver = NewtonSolver(blocks)
        fold_sizes = blocks.fold_groups(lambda block: len(block.x))
        if not fold_sizes:
            return [Trial(penalty, None, math.nan, math.nan) for penalty in penalties]
        refits = solver.solve(
            [Problem(losses.logistic, penalty) for penalty in penalties]
        )
        problems = [
            Problem(
                losses.logistic,
                penalty,
                rows=_exclude_fold(holdout_fold),
                start=refit.coefficients,
            )
            for holdout_fold in fold_sizes
            for penalty, refit in zip(penalties, refits)
        ]
        coefficients = np.array(
            [solution.coefficients for solution in solver.solve(problems)]
        )

        def count_errors(block: Block) -> np.ndarray:
            predictions = block.x @ coefficients[:, 1:].T + coefficients[:, 0] > 0
            return (
                (predictions != block.y[:, None])
                .sum(axis=0)
                .reshape(len(fold_sizes), len(penalties))
            )

        # Misclassification counts, indexed by (evaluated fold, model's holdout fold, penalty).
        errors = np.array(list(blocks.fold_groups(count_errors).values()))

    row_counts = np.array(list(fold_sizes.values()))[:, None]
    holdout_errors = np.diagonal(errors).T
    train_errors = np.mean(
        (errors.sum(axis=0) - holdout_errors)
        / np.maximum(row_counts.sum() - row_counts, 1),
        axis=0,
    )
    models = (to_glm_fit(features, refit, "logit") for refit in refits)
    return list(
        map(
            Trial,
            penalties,
            models,
            train_errors,
            np.mean(holdout_errors / row_counts, axis=0),
        )
    )
