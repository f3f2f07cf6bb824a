"""Generalised linear models (GLMs), robust regression and linear support vector machines (SVMs)."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from statloom.functions import ColumnOrName, as_column
from statloom.models.linear import LinearModel, solve_least_squares
from statloom.numerics import losses
from statloom.numerics.arrow import Features
from statloom.numerics.blocks import Blocks
from statloom.numerics.moments import Moments, block_moments, merge_moments
from statloom.numerics.newton import NewtonSolver, Problem, Solution

# Loss and link function per family. The first three model binary outcomes; the others use half the deviance as loss.
FAMILIES = {
    "logistic": (losses.logistic, "logit"),
    "probit": (losses.probit, "probit"),
    "cauchit": (losses.cauchit, "cauchit"),
    "poisson": (losses.poisson, "log"),
    "gamma": (losses.gamma, "log"),
    "gaussian": (losses.squared, "identity"),
}


@dataclass(frozen=True)
class GlmSpec:
    """GLM specification. The objective is total loss + l2 * sum(b ** 2) + l1 * sum(|b|); the intercept is unpenalised."""

    family: str = "logistic"
    l2: float = 0.0
    l1: float | np.ndarray = 0.0


@dataclass(frozen=True)
class GlmFit:
    """A fitted model with its training row count and total unpenalised loss.

    ``identified`` is false if there is no unique finite minimum, e.g. with perfect separation or collinear features.
    ``standard_errors`` lists the intercept first, then the slopes, and is all NaN for a penalised fit.
    """

    model: LinearModel
    n: int
    loss: float
    standard_errors: np.ndarray
    identified: bool

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return self.model.transform(df)

    def if_identified(self) -> GlmFit:
        """Return this fit if it is identified, otherwise a copy with all estimates set to NaN."""
        if self.identified:
            return self
        model = replace(
            self.model, intercept=math.nan, slopes=self.model.slopes * math.nan
        )
        return replace(
            self,
            model=model,
            loss=math.nan,
            standard_errors=self.standard_errors * math.nan,
        )


def to_glm_fit(
    features: Features,
    solution: Solution,
    link: str = "identity",
    penalised: bool = True,
) -> GlmFit:
    """Convert the optimiser's solution to a :class:`GlmFit`."""
    model = LinearModel(
        features, solution.coefficients[0], solution.coefficients[1:], link
    )
    standard_errors = np.sqrt(np.abs(np.diag(solution.covariance))) * (
        math.nan if penalised else 1.0
    )
    return GlmFit(
        model, solution.n, solution.loss, standard_errors, solution.identified
    )


def _count_features(features: Features) -> int:
    return len(features) if isinstance(features, list | tuple) else 0


def fit_glms(
    train: DataFrame,
    y: ColumnOrName,
    features: Features,
    specs: Mapping[str, GlmSpec],
    weight: ColumnOrName | None = None,
) -> dict[str, GlmFit]:
    """Fit several named GLMs to the same data in about seven passes, shared across all models."""
    with Blocks(train, x=features, y=as_column(y).cast("double"), w=weight) as blocks:
        solver = NewtonSolver(blocks, _count_features(features))
        log_mean = 0.0
        if solver.moments.n and any(
            FAMILIES[spec.family][1] == "log" for spec in specs.values()
        ):
            log_mean = math.log(
                blocks.fold(lambda block: block.y.sum()) / solver.moments.n or 1.0
            )
        links = [FAMILIES[spec.family][1] for spec in specs.values()]
        problems = [
            Problem(
                FAMILIES[spec.family][0],
                spec.l2,
                spec.l1,
                start=[log_mean if link == "log" else 0.0],
            )
            for spec, link in zip(specs.values(), links)
        ]
        return {
            name: to_glm_fit(
                features, solution, link, penalised=bool(spec.l2 or np.any(spec.l1))
            )
            for (name, spec), link, solution in zip(
                specs.items(), links, solver.solve(problems)
            )
        }


def fit_glm(
    train: DataFrame,
    y: ColumnOrName,
    features: Features,
    family: str = "logistic",
    l2: float = 0.0,
    l1: float = 0.0,
) -> GlmFit:
    """Fit a single GLM (logistic regression by default)."""
    return fit_glms(train, y, features, {family: GlmSpec(family, l2, l1)})[family]


def fit_smooth_loss(
    train: DataFrame,
    y: ColumnOrName,
    features: Features,
    loss: losses.Loss,
    l2: float,
    tolerance: float,
) -> GlmFit:
    """Minimise a smooth total loss + l2 * sum(b ** 2) until a step's relative improvement would be below ``tolerance``."""
    with Blocks(train, x=features, y=as_column(y).cast("double")) as blocks:
        return to_glm_fit(
            features,
            NewtonSolver(blocks, _count_features(features)).solve(
                [Problem(loss, l2)], tolerance
            )[0],
        )


def fit_robust(
    train: DataFrame,
    y: ColumnOrName,
    features: Features,
    named_losses: Mapping[str, losses.NonsmoothLoss],
) -> dict[str, GlmFit]:
    """Fit robust regressions with ``losses.two_sided`` or ``losses.huber``, to within 0.1% of the minimum loss."""
    with Blocks(train, x=features, y=as_column(y).cast("double")) as blocks:
        stats = blocks.fold(
            lambda block: block_moments(np.column_stack([block.x, block.y])),
            merge_moments,
        )
        ols_model = solve_least_squares(
            features, Moments(*stats) if stats else Moments.empty(1)
        ).model
        problems = [
            Problem(loss, start=np.r_[ols_model.intercept, ols_model.slopes])
            for loss in named_losses.values()
        ]
        solutions = NewtonSolver(blocks, _count_features(features)).solve_kinked(
            problems
        )
    return {
        name: to_glm_fit(features, solution)
        for name, solution in zip(named_losses, solutions)
    }


def fit_svm(
    train: DataFrame,
    is_positive: ColumnOrName,
    features: Features,
    l2: float,
    weight: ColumnOrName | None = None,
) -> GlmFit:
    """Fit a linear SVM with total hinge loss + l2 * sum(b ** 2). Predictions are scores whose sign gives the class."""
    with Blocks(
        train, x=features, y=as_column(is_positive).cast("double"), w=weight
    ) as blocks:
        return to_glm_fit(
            features,
            NewtonSolver(blocks, _count_features(features)).solve_kinked(
                [Problem(losses.hinge, l2)]
            )[0],
        )
