"""A linear trend plus additive effects for categorical columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from statloom.models.linear import LinearModel, fit_least_squares
from statloom.numerics.arrow import Features
from statloom.operators.aggregates import summarize
from statloom.operators.joins import left_join
from statloom.session import checkpoint, release_checkpoints


@dataclass(frozen=True)
class GroupEffects:
    """A linear trend and an ``_effect`` lookup table per categorical column. Unseen levels have zero effect."""

    trend: LinearModel
    effects: dict[str, DataFrame]

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``prediction``."""
        df = self.trend.transform(df)
        for group_col, level_effects in self.effects.items():
            df = _add_effect(df, level_effects, group_col)
        return df


def fit_group_effects(
    train: DataFrame,
    y: str,
    features: Features,
    group_cols: Sequence[str],
    prior_rows: float = 2.0,
) -> GroupEffects:
    """Fit the trend, then fit each group column in turn to the residuals. List the coarsest groupings first.

    A level's effect is its mean residual, shrunk as if it had ``prior_rows`` extra rows with zero residual.
    """
    if train.isEmpty():
        return GroupEffects(LinearModel(features, np.nan, np.empty(0)), {})
    trend = fit_least_squares(train, y, features).model
    trend_predictions = checkpoint(
        trend.transform(train).select(y, "prediction", *group_cols)
    )
    shrunk_mean = F.sum(col(y) - col("prediction")) / (count("*") + prior_rows)
    effects, predictions = {}, trend_predictions
    for group_col in group_cols:
        effects[group_col] = checkpoint(
            summarize(predictions, [group_col], _effect=shrunk_mean)
        )
        predictions = _add_effect(predictions, effects[group_col], group_col)
    release_checkpoints(trend_predictions)
    return GroupEffects(trend, effects)


def _add_effect(df: DataFrame, level_effects: DataFrame, group_col: str) -> DataFrame:
    return (
        left_join(df, level_effects, [group_col])
        .withColumn("prediction", expr("prediction + ifnull(_effect, 0)"))
        .drop("_effect")
    )
