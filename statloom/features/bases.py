"""Polynomial and spline bases, as native expressions."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, stddev_pop

from statloom.functions import ColumnOrName, as_column, total
from statloom.functions.numeric import positive_part
from statloom.numerics.moments import triangular_factors
from statloom.numerics.selection import column_quantiles


def polynomial_terms(
    columns: Sequence[ColumnOrName], degree: int, interactions: bool = True
) -> list[Column]:
    """Powers and cross terms without the constant, by rising degree: a lower degree's terms come first."""
    values = [as_column(column).cast("double") for column in columns]
    return [
        math.prod((values[index] for index in factors[1:]), start=values[factors[0]])
        for power in range(1, degree + 1)
        for factors in combinations_with_replacement(range(len(values)), power)
        if interactions or len(set(factors)) == 1
    ]


def orthogonalize(train: DataFrame, terms: Sequence[Column]) -> list[Column]:
    """Combine terms so that they are centred and orthonormal on the training rows, keeping their nesting."""
    return _combine_terms(terms, _fit_orthonormal_coefficients(train, terms))


def _fit_orthonormal_coefficients(
    train: DataFrame, terms: Sequence[Column]
) -> list[list[float]]:
    _, factor = triangular_factors(train, [lit(1.0), *terms], lit(0))[0]
    if len(factor) <= len(terms) or np.any(
        np.abs(np.diag(factor)) <= 1e-11 * np.linalg.norm(factor, axis=0)
    ):
        raise ValueError(
            "The terms are linearly dependent on these rows; use a lower degree."
        )
    return np.linalg.inv(factor * np.sign(np.diag(factor))[:, None]).tolist()


def _combine_terms(
    terms: Sequence[Column], mixing: Sequence[Sequence[float]]
) -> list[Column]:
    return [
        mixing[0][j] + total(mixing[i][j] * terms[i - 1] for i in range(1, j + 1))
        for j in range(1, len(mixing))
    ]


@dataclass(frozen=True)
class OrthogonalPolynomials:
    """Polynomials in ``(x - center) / scale``; column d of ``mixing`` has the coefficients of the one of degree d."""

    center: float
    scale: float
    mixing: list[list[float]]

    def columns(self, x: ColumnOrName) -> list[Column]:
        """The polynomials' values, from degree 1 up."""
        return _combine_terms(
            polynomial_terms(
                [(as_column(x) - self.center) / self.scale], len(self.mixing) - 1
            ),
            self.mixing,
        )


def fit_orthogonal_polynomials(
    train: DataFrame, x: str, degree: int
) -> OrthogonalPolynomials:
    """The polynomials that are orthonormal on the training rows, up to ``degree`` or as far as the values allow."""
    degree = min(degree, train.select(x).distinct().limit(degree + 1).count() - 1)
    if degree < 1:
        return OrthogonalPolynomials(0.0, 1.0, [])
    center, scale = train.agg(avg(x), stddev_pop(x)).collect()[0]
    powers = polynomial_terms([(col(x) - center) / scale], degree)
    return OrthogonalPolynomials(
        center, scale, _fit_orthonormal_coefficients(train, powers)
    )


@dataclass(frozen=True)
class SplineBasis:
    """Cubic splines with these sorted knots, the outer two being the boundary, without the constant.

    A natural spline is linear beyond the boundary; the other kind continues its end pieces and spans the same
    functions as B-splines.
    """

    knots: tuple[float, ...]
    natural: bool = True

    def _terms(self, x: Column | np.ndarray, ramp: Callable, power: int = 3) -> list:
        if len(self.knots) < 2:
            return []
        low = self.knots[0]
        span = self.knots[-1] - self.knots[0]
        u = (x - low) / span
        knots = [(knot - low) / span for knot in self.knots]
        if not self.natural:
            return [u, u**2, u**3, *(ramp(u - knot) ** 3 for knot in knots[1:-1])]
        beyond = ramp(u - 1) ** power
        bends = [(ramp(u - knot) ** power - beyond) / (1 - knot) for knot in knots[:-1]]
        return [u, *(bend - bends[-1] for bend in bends[:-1])]

    def columns(self, x: ColumnOrName) -> list[Column]:
        """The basis functions of a column."""
        return self._terms(as_column(x), positive_part)

    def matrix(self, x: np.ndarray) -> np.ndarray:
        """The basis functions of a vector, one per column."""
        return (
            np.array(self._terms(x, lambda u: np.maximum(u, 0))).reshape(-1, len(x)).T
        )

    def roughness(self) -> np.ndarray:
        """The matrix of a natural spline's integrated squared second derivative, up to a constant factor."""
        knots = np.array(self.knots)
        points = np.r_[knots[:-1], (knots[:-1] + knots[1:]) / 2, knots[1:]]
        simpson = np.concatenate([np.diff(knots) * weight for weight in (1, 4, 1)])
        second_derivatives = self._terms(points, lambda u: np.maximum(u, 0), power=1)
        curvature = np.reshape(second_derivatives, (len(knots) - 1, len(points)))
        curvature[:1] = 0
        return curvature * simpson @ curvature.T


def fit_splines(
    train: DataFrame, wanted: Sequence[tuple[str, int, bool]]
) -> list[SplineBasis]:
    """A basis with knots at evenly spaced quantiles for each ``(column, degrees of freedom, natural)``."""
    shares = [
        np.linspace(0, 1, dof + 1 if natural else dof - 1).tolist()
        for _, dof, natural in wanted
    ]
    probabilities = sorted({share for listed in shares for share in listed})
    found = column_quantiles(
        train, sorted({name for name, _, _ in wanted}), probabilities
    )
    return [
        SplineBasis(
            tuple(
                sorted(
                    {
                        q
                        for p, q in zip(probabilities, found.get(name, ()))
                        if p in listed
                    }
                )
            ),
            natural,
        )
        for (name, _, natural), listed in zip(wanted, shares)
    ]
