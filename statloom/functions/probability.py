"""Inverse link functions and log likelihoods that are numerically stable in the extreme tails."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    atan2,
    exp,
    factorial,
    least,
    lit,
    log,
    log1p,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from statloom.functions import ColumnOrName, as_column, total
from statloom.functions.numeric import positive_part
from statloom.functions.vectors import element_sum, normalize, subtract
from statloom.numerics.special import ERFC_NODES, ERFC_STEP


def sigmoid(score: ColumnOrName) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-as_column(score)))


def softplus(score: ColumnOrName) -> Column:
    """Compute ln(1 + exp(score)) without overflow. For log odds, this is the logistic loss of a negative example."""
    return positive_part(score) + log1p(exp(-F.abs(score)))


def normal_cdf(score: ColumnOrName) -> Column:
    """Compute the standard normal CDF using the quadrature rule from ``numerics.special``."""
    x = least(F.abs(score), lit(40.0)) / math.sqrt(2)
    x_squared = x * x
    series = (
        x
        * exp(-x_squared)
        * total(weight / (x_squared + node) for node, weight in ERFC_NODES)
    )
    pole_correction = when(
        x < math.pi / ERFC_STEP, 2 / (1 + exp(2 * math.pi / ERFC_STEP * x))
    ).otherwise(0.0)
    tail = (series + pole_correction) / 2
    return when(as_column(score) < 0, tail).when(as_column(score) >= 0, 1 - tail)


def cauchy_cdf(score: ColumnOrName) -> Column:
    """Compute the standard Cauchy CDF."""
    return atan2(lit(1.0), -as_column(score)) / math.pi


def softmax(scores: ColumnOrName) -> Column:
    """Convert an array of logits to probabilities that sum to 1."""
    shifted = subtract(scores, array_repeat(array_max(scores), size(scores)))
    return normalize(transform(shifted, lambda score: exp(score)), p=1)


def log_factorial(count: ColumnOrName) -> Column:
    """Compute ln(count!) for a non-negative integer, exactly up to 20 and with Stirling's series above that."""
    n = as_column(count).cast("double")
    correction = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * n * n)) / (n * n)) / (n * n)
    ) / n
    stirling = (n + 0.5) * log(n) - n + math.log(2 * math.pi) / 2 + correction
    return when(n <= 20, log(factorial(n.try_cast("int")))).otherwise(stirling)


def times_log(count: Column, rate: Column) -> Column:
    """Compute count * ln(rate), returning 0 for a zero count and -inf for a positive count with a zero rate."""
    return (
        when(count == 0, 0.0)
        .when(rate == 0, count * -math.inf)
        .otherwise(count * log(rate))
    )


def log_normal_pdf(
    value: ColumnOrName, mean: float | Column, variance: float | Column
) -> Column:
    """Compute the log density of a normal distribution."""
    variance = lit(variance)
    return (
        -(
            try_divide((as_column(value) - mean) ** 2, variance)
            + log(2 * math.pi * variance)
        )
        / 2
    )


def log_poisson_pmf(count: ColumnOrName, rate: float | Column) -> Column:
    """Compute the Poisson log probability of a count."""
    return times_log(as_column(count), lit(rate)) - rate - log_factorial(count)


def log_multinomial_pmf(counts: ColumnOrName, probabilities: ColumnOrName) -> Column:
    """Compute the multinomial log probability of an array of category counts."""
    log_coefficient = log_factorial(element_sum(counts)) - element_sum(
        counts, log_factorial
    )
    return log_coefficient + element_sum(zip_with(counts, probabilities, times_log))
