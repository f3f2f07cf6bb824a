"""Least-squares regression, solved from the moments of ``[*features, y]`` computed in a single pass."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, exp, lit, posexplode

from statloom.functions import ColumnOrName, as_column, total
from statloom.functions.probability import cauchy_cdf, normal_cdf, sigmoid
from statloom.functions.vectors import dot
from statloom.numerics.arrow import Features, make_batch_udf, vector
from statloom.numerics.eigen import eigenpairs
from statloom.numerics.moments import (
    Moments,
    moments,
    moments_table,
    triangular_factors,
)
from statloom.numerics.quadratic import pseudo_inverse

INVERSE_LINKS = {
    "identity": as_column,
    "logit": sigmoid,
    "probit": normal_cdf,
    "cauchit": cauchy_cdf,
    "log": exp,
}

# Percent error is treated as undefined for responses this close to zero.
MIN_PERCENT_ERROR_DENOMINATOR = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """A linear predictor with a link function. Scoring is a projection, so it also works on streaming DataFrames."""

    features: Features
    intercept: float
    slopes: np.ndarray
    link: str = "identity"

    @property
    def coefficients(self) -> dict[str, float]:
        """The intercept and slopes, keyed by name. Requires named features."""
        return dict(
            zip(
                ["intercept", *self.features],
                [float(self.intercept), *self.slopes.tolist()],
                strict=True,
            )
        )

    def score(self) -> Column:
        """Return the linear predictor, intercept + features @ slopes, or null if the training data was empty."""
        if math.isnan(self.intercept):
            return lit(None).cast("double")
        if isinstance(self.features, str | Column):
            return float(self.intercept) + dot(self.features, lit(self.slopes))
        return float(self.intercept) + total(
            as_column(x) * b for x, b in zip(self.features, self.slopes.tolist())
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        scored_df = df.withColumn("prediction", self.score())
        return scored_df.withColumn(
            "prediction", INVERSE_LINKS[self.link]("prediction")
        )

    def mse(self, stats: Moments) -> float:
        """Compute the linear predictor's mean squared error from moments, without another pass over the data."""
        if not stats.n:
            return math.nan
        contrast = np.r_[self.slopes, -1.0]
        return (
            max(contrast @ stats.scatter @ contrast, 0.0) / stats.weight
            + (self.intercept + contrast @ stats.mean) ** 2
        )


@dataclass(frozen=True)
class LeastSquaresFit:
    """A least-squares model with the moments, Gram pseudo-inverse and design matrix rank needed for inference."""

    model: LinearModel
    moments: Moments
    inverse: np.ndarray
    rank: int
    has_intercept: bool = True

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return self.model.transform(df)

    def standard_errors(self) -> np.ndarray:
        """Return standard errors, intercept first; NaN if the fit is rank-deficient or has no degrees of freedom left."""
        stats = self.moments
        n_features = len(self.inverse)
        if self.rank < n_features + self.has_intercept or stats.n <= self.rank:
            return np.full(n_features + 1, np.nan)
        intercept_factor = (
            1 / stats.weight + stats.mean[:-1] @ self.inverse @ stats.mean[:-1]
            if self.has_intercept
            else 0.0
        )
        residual_variance = self.model.mse(stats) * stats.weight / (stats.n - self.rank)
        return np.sqrt(
            residual_variance * np.r_[intercept_factor, np.diag(self.inverse)]
        )

    def diagnostics(
        self, df: DataFrame, y: str, weight: ColumnOrName | None = None
    ) -> DataFrame:
        """Add ``fitted``, ``residual`` and ``leverage`` (hat matrix diagonal) columns."""
        features = self.model.features
        feature_cols = (
            [vector(features)[i] for i in range(len(self.inverse))]
            if isinstance(features, str | Column)
            else features
        )
        means = self.moments.mean[:-1] * self.has_intercept
        centred = [as_column(x) - mean for x, mean in zip(feature_cols, means.tolist())]
        dot_products = (
            total(x * entry for x, entry in zip(centred, row))
            for row in self.inverse.tolist()
        )
        quadratic_form = total(x * product for x, product in zip(centred, dot_products))
        leverage = quadratic_form + self.has_intercept / (self.moments.weight or 1)
        if weight is not None:
            leverage *= as_column(weight)
        fitted = self.model.score()
        return df.withColumns(
            {"fitted": fitted, "residual": col(y) - fitted, "leverage": leverage}
        )


def with_response(features: Features, *responses: ColumnOrName) -> Features:
    """Append the responses to the features, giving the input columns for regression moments."""
    if isinstance(features, str | Column):
        return concat(as_column(features).cast("array<double>"), vector(responses))
    return [*features, *responses]


def model_from_slopes(
    features: Features, stats: Moments, slopes: np.ndarray
) -> LinearModel:
    """Build a model from the given slopes and the corresponding least-squares intercept."""
    return LinearModel(features, stats.mean[-1] - stats.mean[:-1] @ slopes, slopes)


def solve_least_squares(
    features: Features, stats: Moments, intercept: bool = True
) -> LeastSquaresFit:
    """Solve least squares from the moments of ``[*features, y]``, using the minimum-norm slopes if not unique."""
    gram = stats.scatter if intercept else stats.cross_products
    inverse, rank = pseudo_inverse(gram[:-1, :-1])
    slopes = inverse @ gram[:-1, -1]
    model = (
        model_from_slopes(features, stats, slopes)
        if intercept
        else LinearModel(features, 0.0, slopes)
    )
    return LeastSquaresFit(model, stats, inverse, int(rank) + intercept, intercept)


def fit_least_squares(
    train: DataFrame,
    y: ColumnOrName,
    features: Features,
    weight: ColumnOrName | None = None,
    intercept: bool = True,
) -> LeastSquaresFit:
    """Fit ordinary least squares, or weighted least squares on the rows with positive ``weight``."""
    return solve_least_squares(
        features, moments(train, with_response(features, y), weight), intercept
    )


def fit_principal_component_regressions(
    features: Features, stats: Moments, rtol: float = 1e-6
) -> list[tuple[LinearModel, float]]:
    """Regress on the first 0, 1, 2, ... principal components, returning each model and its share of feature variance.

    Components whose variance is at most ``rtol`` times that of the first are dropped.
    """
    eigenvalues, eigenvectors = eigenpairs(stats.scatter[:-1, :-1])
    rank = int(np.sum(eigenvalues > rtol * eigenvalues[0]))
    component_slopes = eigenvectors[:, :rank] * (
        stats.scatter[-1, :-1] @ eigenvectors[:, :rank] / eigenvalues[:rank]
    )
    return [
        (
            model_from_slopes(features, stats, component_slopes[:, :k].sum(axis=1)),
            eigenvalues[:k].sum() / (eigenvalues.sum() or 1),
        )
        for k in range(rank + 1)
    ]


def fit_least_squares_by_group(
    train: DataFrame,
    responses: Sequence[str],
    features: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Fit one model per group and response: ``(*by, response, n, rank, intercept, slopes, rss, r2)``.

    Groups are aggregated to moments and solved in batches on the executors, so this scales to any size or
    number of groups. ``rank`` excludes the intercept.
    """
    p = len(features)
    n_cols = len(features) + len(responses)

    def solve_batch(
        mean: np.ndarray, flat_scatter: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        scatter = flat_scatter.reshape(-1, n_cols, n_cols)
        inverse, rank = pseudo_inverse(scatter[:, :p, :p])
        slopes = scatter[:, p:, :p] @ inverse
        tss = np.diagonal(scatter, axis1=1, axis2=2)[:, p:]
        rss = np.maximum(tss - (slopes * scatter[:, p:, :p]).sum(axis=2), 0)
        intercepts = mean[:, p:] - (slopes * mean[:, None, :p]).sum(axis=2)
        return rank, intercepts, slopes, rss, 1 - rss / np.where(tss > 0, tss, np.nan)

    return_schema = "rank int, intercept array<double>, slopes array<array<double>>, rss array<double>, r2 array<double>"
    moments_df = moments_table(train, [*features, *responses], by)
    fits_df = moments_df.select(
        *by,
        "n",
        make_batch_udf(solve_batch, return_schema)("mean", "scatter").alias("_fit"),
    )
    exploded_df = fits_df.select(
        "*", posexplode(lit(list(responses))).alias("_index", "response")
    )
    result_cols = (
        col("_fit")[name][col("_index")].alias(name)
        for name in ("intercept", "slopes", "rss", "r2")
    )
    return exploded_df.select(*by, "response", "n", "_fit.rank", *result_cols)


def solve_triangular_factor(
    factor: np.ndarray, n_terms: int
) -> tuple[np.ndarray, bool]:
    """Regress a QR factor's last column on its first ``n_terms`` columns; return the solution and a full-rank flag."""
    norms = np.linalg.norm(factor[:, :n_terms], axis=0)
    norms[norms == 0] = 1.0
    solution, _, rank, _ = np.linalg.lstsq(
        factor[:, :n_terms] / norms, factor[:, -1], rcond=1e-12
    )
    return solution / norms, rank == n_terms


def is_percent_error_defined(y: ColumnOrName) -> Column:
    """Check whether the response is far enough from zero to compute a meaningful percent error."""
    return F.abs(y) > MIN_PERCENT_ERROR_DENOMINATOR


def fit_percent_error_models(
    train: DataFrame, y: str, features: Sequence[ColumnOrName], by: ColumnOrName
) -> dict[Any, tuple[LinearModel, float]]:
    """Minimise mean squared percent error per group, returning the model and error for groups with a unique fit.

    This is least squares with weights 1 / y^2. A few small responses can dominate the weights and make the normal
    equations ill-conditioned, so QR decomposition is used instead.
    """
    scaled_terms = [as_column(term) / col(y) for term in (lit(1.0), *features)]
    fits = {}
    for group, (n, factor) in triangular_factors(
        train.where(is_percent_error_defined(y)), [*scaled_terms, lit(1.0)], by
    ).items():
        solution, is_full_rank = solve_triangular_factor(factor, len(scaled_terms))
        if is_full_rank:
            residuals = factor @ np.r_[solution, -1.0]
            fits[group] = (
                LinearModel(features, solution[0], solution[1:]),
                residuals @ residuals / n,
            )
    return fits


def fit_basis_regressions(
    train: DataFrame, y: ColumnOrName, bases: Sequence[Sequence[Column]]
) -> list[LinearModel]:
    """Fit least squares on each basis in a single pass. Handles nearly collinear terms, e.g. polynomials or splines."""
    columns = [lit(1.0), *(term for terms in bases for term in terms), y]
    n, factor = triangular_factors(train, columns, lit(0)).get(
        0, (0, np.zeros((1, len(columns))))
    )
    models, start = [], 1
    for terms in bases:
        solution, _ = solve_triangular_factor(
            factor[:, [0, *range(start, start + len(terms)), -1]], len(terms) + 1
        )
        models.append(
            LinearModel(list(terms), solution[0] if n else math.nan, solution[1:])
        )
        start += len(terms)
    return models
