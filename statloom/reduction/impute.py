"""Missing value imputation using a low-rank approximation of the table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit

from statloom.functions.numeric import finite_or_null
from statloom.functions.text import paste
from statloom.numerics.arrow import make_batch_udf
from statloom.numerics.blocks import Blocks
from statloom.numerics.eigen import eigenpairs
from statloom.numerics.moments import (
    Moments,
    block_moments,
    merge_moments,
    moments_by_group_to_dict,
)

MAX_PATTERN_COLUMNS = 12


@dataclass(frozen=True)
class Imputer:
    """Fitted imputer holding each column's initial fill value and each iteration's column means and components."""

    columns: tuple[str, ...]
    first_guess: np.ndarray
    iterations: tuple[tuple[np.ndarray, np.ndarray], ...] = ()

    def fill(self, x: np.ndarray) -> np.ndarray:
        """Impute the NaNs in a block by replaying the fitted iterations; the imputed table is never materialized."""
        is_missing = np.isnan(x)
        imputed = np.where(is_missing, self.first_guess, x)
        for mean, components in self.iterations:
            imputed = np.where(
                is_missing, (imputed - mean) @ components @ components.T + mean, x
            )
        return imputed

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute null and non-finite values in the fitted columns."""
        if not self.columns:
            return df
        imputed_df = df.withColumn(
            "_filled",
            make_batch_udf(self.fill, "array<double>")(
                _fill_missing(self.columns, np.nan)
            ),
        )
        return imputed_df.withColumns(
            {name: col("_filled")[i] for i, name in enumerate(self.columns)}
        ).drop("_filled")


def _fill_missing(columns: Sequence[str], fill_value: float) -> list[Column]:
    return [coalesce(finite_or_null(name), lit(fill_value)) for name in columns]


def fit_imputer(
    df: DataFrame, columns: Sequence[str], rank: int, iterations: int
) -> Imputer:
    """Fit an imputer that starts from column means and iteratively applies the best rank-``rank`` approximation.

    Columns with no observed values are skipped. The update is linear across rows with the same missingness pattern,
    so for narrow tables a single pass that computes per-pattern moments gives exact results for all iterations.
    Wider tables need one pass per iteration.
    """
    means = df.agg(*(avg(finite_or_null(name)) for name in columns)).collect()[0]
    observed_means = {
        name: mean for name, mean in zip(columns, means) if mean is not None
    }
    initial = Imputer(tuple(observed_means), np.array(list(observed_means.values())))

    def run_iterations(compute_moments: Callable[[Imputer], tuple]) -> Imputer:
        imputer = initial
        for _ in range(iterations):
            moments = Moments(*compute_moments(imputer))
            step = moments.mean, eigenpairs(moments.scatter)[1][:, :rank]
            imputer = Imputer(
                initial.columns, initial.first_guess, (*imputer.iterations, step)
            )
        return imputer

    if not observed_means:
        return initial
    if len(observed_means) <= MAX_PATTERN_COLUMNS:
        points, weights = _summarize_missing_patterns(df, initial.columns)
        return run_iterations(
            lambda imputer: block_moments(imputer.fill(points), weights)
        )
    with Blocks(df, x=_fill_missing(initial.columns, np.nan)) as blocks:
        return run_iterations(
            lambda imputer: blocks.fold(
                lambda block: block_moments(imputer.fill(block.x)), merge_moments
            )
        )


def _summarize_missing_patterns(
    df: DataFrame, columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return weighted sigma points that match the moments of the rows in each missingness pattern."""
    pattern_key = paste(
        *(finite_or_null(name).isNull().cast("int") for name in columns), sep=""
    )
    points, weights, n_columns = [], [], len(columns)
    for pattern, moments in moments_by_group_to_dict(
        df, _fill_missing(columns, 0.0), pattern_key
    ).items():
        eigenvalues, eigenvectors = eigenpairs(moments.scatter / moments.weight)
        offsets = (eigenvectors * np.sqrt(n_columns * np.maximum(eigenvalues, 0))).T
        points.append(
            np.where(
                [flag == "1" for flag in pattern],
                np.nan,
                moments.mean + np.vstack([offsets, -offsets]),
            )
        )
        weights.append(np.full(2 * n_columns, moments.weight / (2 * n_columns)))
    return np.vstack(points), np.concatenate(weights)
