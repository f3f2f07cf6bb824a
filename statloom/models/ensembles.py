"""Ensemble methods: bagging, voting and stacking."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    var_pop,
    when,
)

from statloom.functions import ColumnOrName
from statloom.functions.draws import key_hash
from statloom.functions.text import paste
from statloom.models import Predictor
from statloom.models.glm import GlmSpec, GlmFit, fit_glms
from statloom.models.linear import LinearModel, solve_least_squares
from statloom.numerics import quadratic
from statloom.numerics.arrow import Features, make_batch_udf
from statloom.numerics.blocks import Block, Blocks, elementwise_merge
from statloom.numerics.draws import resample_counts
from statloom.numerics.moments import (
    Moments,
    block_moments,
    merge_moments,
    moments_by_group_to_dict,
)
from statloom.operators.aggregates import summarize
from statloom.operators.columns import append_struct_fields
from statloom.operators.sets import bind_rows

STACKING_CONSTRAINTS = ("free", "non_negative", "convex")


@dataclass(frozen=True)
class BaggedModel:
    """Linear models fitted to bootstrap resamples, which are regenerated from the key and seed rather than stored."""

    features: tuple[str, ...]
    key: str
    seed: int
    intercepts: np.ndarray
    slopes: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the ensemble mean as ``prediction``."""
        return LinearModel(
            self.features, self.intercepts.mean(), self.slopes.mean(axis=0)
        ).transform(df)

    def bias_variance(self, df: DataFrame, y: str) -> DataFrame:
        """Append ``prediction`` and the models' per-row ``mse``, decomposed into ``bias_sq`` and ``variance``.

        The bias is measured against the observed y, so it includes the irreducible noise.
        """
        intercepts, slopes = self.intercepts, self.slopes
        variance = make_batch_udf(
            lambda x: (x @ slopes.T + intercepts).var(axis=1), "double"
        )(self.features)
        scored = self.transform(df).withColumns(
            {"bias_sq": (col("prediction") - col(y)) ** 2, "variance": variance}
        )
        return scored.withColumn("mse", col("bias_sq") + col("variance"))

    def out_of_bag(self, train: DataFrame, y: str) -> DataFrame:
        """Append ``n_out`` (the row's out-of-bag model count), their mean ``oob_prediction`` and its ``oob_loss``."""
        intercepts, slopes = self.intercepts, self.slopes

        def predict_oob(
            x: np.ndarray, keys: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            oob_mask = np.column_stack(
                [resample_counts(keys, index) == 0 for index in range(len(slopes))]
            )
            n_out = oob_mask.sum(axis=1)
            return n_out, ((x @ slopes.T + intercepts) * oob_mask).sum(
                axis=1
            ) / np.where(n_out, n_out, np.nan)

        oob_udf = make_batch_udf(predict_oob, "n_out int, oob_prediction double")
        scored = append_struct_fields(
            train, oob_udf(self.features, key_hash(self.seed, self.key))
        )
        return scored.withColumn("oob_loss", (col("oob_prediction") - col(y)) ** 2)


def fit_bagged_least_squares(
    train: DataFrame,
    y: str,
    features: Sequence[str],
    key: str,
    n_models: int,
    seed: int,
    subset_size: int | None = None,
) -> BaggedModel:
    """Fit one model per bootstrap resample in a single pass, optionally on a random feature subset for each.

    The subsets rotate through random permutations of the features, so each feature is excluded about equally often.
    """

    def summarize_resamples(block: Block) -> list[tuple]:
        return [
            block_moments(block.x, resample_counts(block.key, index))
            for index in range(n_models)
        ]

    n_features = len(features)
    rng = np.random.default_rng(seed)
    summaries = Blocks(train, x=[*features, y], key=key_hash(seed, key)).fold(
        summarize_resamples, elementwise_merge(merge_moments)
    )
    resamples = [
        Moments(*summary)
        for summary in summaries or [Moments.empty(n_features + 1)] * n_models
    ]
    fallback = max(resamples, key=lambda moments: moments.n)
    intercepts = np.zeros(n_models)
    slopes = np.zeros((n_models, n_features))
    for index, moments in enumerate(resamples):
        if index % n_features == 0:
            permutation = rng.permutation(n_features)
        feature_indices = np.roll(permutation, index)[:subset_size].tolist()
        fit = solve_least_squares(
            (),
            (moments if moments.n else fallback).subset([*feature_indices, n_features]),
        ).model
        intercepts[index] = fit.intercept
        slopes[index, feature_indices] = fit.slopes
    return BaggedModel(tuple(features), key, seed, intercepts, slopes)


def bootstrap_predictions(
    fit: Callable[[DataFrame], Predictor],
    train: DataFrame,
    df: DataFrame,
    key: str,
    n_models: int,
    seed: int,
) -> DataFrame:
    """Call ``fit`` on each bootstrap resample and score ``df``, adding a ``model`` index and its ``prediction``.

    Uses the same resamples as :func:`fit_bagged_least_squares`, but needs one fit per resample instead of one pass.
    ``_draw`` is the unique key within a resample. Aggregate the result with :func:`vote` or :func:`bias_variance`.
    """
    predictions = []
    for index in range(n_models):
        draw_count = make_batch_udf(partial(resample_counts, resample=index), "int")(
            key_hash(seed, key)
        )
        resample = train.withColumn(
            "_draw", explode(sequence(lit(0), draw_count))
        ).where("_draw > 0")
        model = fit(resample.withColumn("_draw", paste(key, "_draw", sep="/")))
        predictions.append(model.transform(df).withColumn("model", lit(index)))
    return bind_rows(*predictions)


def bias_variance(predictions: DataFrame, key: str, y: str) -> DataFrame:
    """Aggregate per-model predictions by key into ``(key, prediction, bias_sq, variance, mse)``."""
    error = col("prediction") - col(y)
    return summarize(
        predictions,
        [key],
        prediction=avg("prediction"),
        bias_sq=avg(error) ** 2,
        variance=var_pop("prediction"),
        mse=avg(error * error),
    )


def vote(predictions: DataFrame, key: str, value: str, threshold: float) -> DataFrame:
    """Aggregate predictions into ``(key, n_models, mean_prediction, votes, majority)``. A tie is not a majority."""
    n_models = count(value).cast("int")
    votes = count_if(col(value) >= threshold).cast("int")
    return summarize(
        predictions,
        [key],
        n_models=n_models,
        mean_prediction=avg(value),
        votes=votes,
        majority=when(n_models > 0, 2 * votes > n_models),
    )


def stack(
    predictions: Features, moments: Moments, constraint: str = "convex"
) -> LinearModel:
    """Fit least-squares stacking weights, with no intercept, from the held-out moments of ``[*predictions, y]``.

    ``constraint`` is "free", "non_negative" or "convex" (non-negative weights that sum to 1).
    """
    gram = moments.cross_products
    if constraint == "free":
        return LinearModel(
            predictions, 0.0, quadratic.solve(gram[:-1, :-1], gram[:-1, -1])
        )
    weight_sum = {"non_negative": None, "convex": 1.0}[constraint]
    return LinearModel(
        predictions,
        0.0,
        quadratic.solve_box_constrained(
            gram[:-1, :-1], gram[:-1, -1], 0.0, np.inf, weight_sum
        ),
    )


def fit_fair_stacking(
    train: DataFrame,
    positive: ColumnOrName,
    predictions: Features,
    protected: Column,
    penalties: Sequence[float],
    l2: float,
) -> tuple[np.ndarray, dict[float, GlmFit]]:
    """Fit logistic stacking with a penalty on two groups' mean score gap. Return the biases and one fit per penalty.

    ``protected`` is true for one group, false for the other and null for neither. A model's bias is its mean
    prediction in the first group minus that in the second. Each fit minimises the mean logistic loss
    + l2 * sum(weight ** 2) + penalty * |sum(weight * bias)|.
    """
    groups = moments_by_group_to_dict(
        train, predictions, coalesce(protected.cast("int"), lit(-1))
    )
    if not groups:
        return np.empty(0), {}
    n = sum(moments.n for moments in groups.values())
    n_models = len(next(iter(groups.values())).mean)
    bias = (
        groups[1].mean - groups[0].mean
        if {0, 1} <= groups.keys()
        else np.zeros(n_models)
    )
    specs = {
        penalty: GlmSpec("logistic", n * l2, n * penalty * bias[None, :])
        for penalty in penalties
    }
    return bias, fit_glms(train, positive, predictions, specs)
