"""Feature centering and scaling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, lit, stddev_samp, when

from statloom.functions.numeric import finite_or_null


@dataclass(frozen=True)
class Scaler:
    """Per-column centering and scaling parameters. A scale of 0 marks a constant column."""

    centers: dict[str, float]
    scales: dict[str, float]

    def scaled(self, name: str) -> Column:
        """Return the scaled column. Missing values and all values of a constant column become 0."""
        if not self.scales[name]:
            return lit(0.0)
        return coalesce(
            (finite_or_null(name) - self.centers[name]) / self.scales[name], lit(0.0)
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their scaled values."""
        return df.withColumns({name: self.scaled(name) for name in self.centers})


def fit_scaler(
    df: DataFrame, columns: Sequence[str], center: bool = True, scale: bool = True
) -> Scaler:
    """Compute each column's mean and sample standard deviation from its finite values."""
    if not columns:
        return Scaler({}, {})
    values = [finite_or_null(name) for name in columns]
    stats = df.agg(
        *(array(avg(x), when(F.min(x) < F.max(x), stddev_samp(x))) for x in values)
    ).collect()[0]
    return Scaler(
        {
            name: (mean or 0.0) if center else 0.0
            for name, (mean, _) in zip(columns, stats)
        },
        {name: (sd or 0.0) if scale else 1.0 for name, (_, sd) in zip(columns, stats)},
    )


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to zero mean and unit variance using statistics computed from ``df``."""
    return fit_scaler(df, columns).transform(df)
