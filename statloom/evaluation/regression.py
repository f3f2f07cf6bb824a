"""Regression error metrics and comparison of prediction tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from statloom.functions import ColumnOrName, as_column
from statloom.functions.numeric import finite_or_null, positive_part
from statloom.models.linear import MIN_PERCENT_ERROR_DENOMINATOR
from statloom.operators.aggregates import summarize
from statloom.operators.joins import full_join


def mean_squared_error(
    y: ColumnOrName, prediction: ColumnOrName = "prediction"
) -> Column:
    """Return the mean squared error as an aggregate expression."""
    error = as_column(prediction) - as_column(y)
    return avg(error * error)


def regression_metrics(
    df: DataFrame,
    y: str,
    prediction: str = "prediction",
    by: Sequence[str] = (),
    quantile: float = 0.5,
    huber_threshold: float = 1.0,
    margin: float = 0.0,
) -> DataFrame:
    """Compute ten metrics of the error (prediction - y) in one aggregation. Percent errors skip near-zero targets."""
    error = col(prediction) - col(y)
    abs_error = F.abs(error)
    mse = mean_squared_error(y, prediction)
    relative_error = when(
        F.abs(y) > MIN_PERCENT_ERROR_DENOMINATOR, F.abs(error / col(y))
    )
    return summarize(
        df,
        by,
        n=count(error),
        mean_error=avg(error),
        mse=mse,
        rmse=sqrt(mse),
        r2=when(F.min(y) < F.max(y), 1 - try_divide(mse, var_pop(y))),
        mae=avg(abs_error),
        mape=avg(relative_error),
        mspe=avg(relative_error * relative_error),
        pinball=avg(when(error > 0, 1 - quantile).otherwise(quantile) * abs_error),
        huber=avg(
            when(abs_error < huber_threshold, abs_error * abs_error / 2).otherwise(
                huber_threshold * (abs_error - huber_threshold / 2)
            )
        ),
        eps_insensitive=avg(positive_part(abs_error - margin)),
    )


def prediction_ranges(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return each key's row count (``lines``), null or non-finite count (``blank``), and ``low`` and ``high`` values.

    The largest difference between two sets depends only on their extremes, so duplicate keys need no many-to-many join.
    """
    finite_value = finite_or_null(value)
    return summarize(
        df,
        keys,
        lines=count("*"),
        blank=count_if(finite_value.isNull()),
        low=F.min(finite_value),
        high=F.max(finite_value),
    )


def max_abs_difference(suffixes: tuple[str, str] = ("_x", "_y")) -> Column:
    """Aggregate the maximum absolute difference between finite values of two joined :func:`prediction_ranges`."""
    a, b = suffixes
    return F.max(
        greatest(col(f"high{a}") - col(f"low{b}"), col(f"high{b}") - col(f"low{a}"))
    )


def compare_predictions(
    a: DataFrame, b: DataFrame, key: str, value: str, tolerance: float = 1e-8
) -> DataFrame:
    """Compare two prediction tables and return one row of ``(n_a, n_b, n_unmatched, max_abs_diff, agree)``."""
    ranges = [prediction_ranges(df, [key], value) for df in (a, b)]
    joined = full_join(ranges, [key]).fillna(
        0, ["lines_x", "lines_y", "blank_x", "blank_y"]
    )
    all_match = bool_and(expr("lines_x = lines_y and blank_x + blank_y = 0")) & (
        max_abs_difference() < tolerance
    )
    return summarize(
        joined,
        n_a=zeroifnull(F.sum("lines_x")),
        n_b=zeroifnull(F.sum("lines_y")),
        n_unmatched=count_if(least("lines_x", "lines_y") == 0),
        max_abs_diff=max_abs_difference(),
        agree=coalesce(all_match, lit(False)),
    )


def relative_score(
    error: Column, baseline: Column, best: Column, exponent: float = 1.0
) -> Column:
    """Rescale ``error`` from baseline (0) to best (1) and raise to ``exponent``; null unless it beats the baseline."""
    return when(error < baseline, ((baseline - error) / (baseline - best)) ** exponent)
