"""Mean-based predictors: global mean, group means and group means with shrinkage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    try_divide,
    var_samp,
    when,
)

from statloom.functions.numeric import finite_or_null, is_finite
from statloom.operators.aggregates import summarize
from statloom.operators.joins import join_group_values, left_join
from statloom.session import checkpoint


@dataclass(frozen=True)
class MeanModel:
    """Predicts a constant, or null if there was no valid training data."""

    mean: float | None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        return df.withColumn("prediction", lit(self.mean).cast("double"))


@dataclass(frozen=True)
class GroupMeanModel:
    """Predicts each row's group mean. The means are stored in a DataFrame to scale to any number of groups."""

    means: DataFrame
    by: tuple[str, ...]
    fallback: MeanModel

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, using the fallback model for unseen groups."""
        joined_df = self.fallback.transform(left_join(df, self.means, self.by))
        return joined_df.withColumn(
            "prediction", coalesce("_group_mean", "prediction")
        ).drop("_group_mean")


def fit_mean_model(train: DataFrame, y: str) -> MeanModel:
    """Fit a model that predicts the mean of the finite responses."""
    return MeanModel(train.agg(avg(finite_or_null(y))).collect()[0][0])


def fit_group_mean_model(
    train: DataFrame, y: str, by: Sequence[str], fallback: MeanModel | None = None
) -> GroupMeanModel:
    """Fit a mean per group, treating null as a valid group key. ``fallback`` defaults to the global mean."""
    means = checkpoint(summarize(train.where(is_finite(y)), by, _group_mean=avg(y)))
    return GroupMeanModel(means, tuple(by), fallback or fit_mean_model(train, y))


def shrink_group_means(train: DataFrame, y: str, by: Sequence[str]) -> DataFrame:
    """Shrink group means toward the global mean based on sampling variance: ``(*by, n, effect, factor, estimate)``.

    ``effect`` is the group mean minus the global mean. ``factor`` is the plug-in estimate of the shrinkage factor
    that minimises mean squared error, effect^2 / (effect^2 + variance / n), or 0 for a single-row group.
    """
    valid_df = train.where(is_finite(y))
    variance = when(F.min(y) < F.max(y), var_samp(y)).when(count("*") > 1, 0.0)
    group_stats_df = summarize(
        valid_df, by, n=count("*"), _mean=avg(y), _variance=variance
    )
    effect = col("_mean") - col("_grand")
    factor = coalesce(
        try_divide(effect**2, effect**2 + col("_variance") / col("n")), lit(0.0)
    )
    estimate = col("_grand") + factor * effect
    joined_df = join_group_values(
        group_stats_df, summarize(valid_df, _grand=avg(y)), ()
    )
    return joined_df.select(
        *by,
        "n",
        effect.alias("effect"),
        factor.alias("factor"),
        estimate.alias("estimate"),
    )
