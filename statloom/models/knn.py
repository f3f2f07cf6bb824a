"""k-nearest-neighbour (kNN) prediction. A neighbour table built for one k can be reused for any smaller k."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    expm1,
    inline,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
)

from statloom.functions.draws import key_hash
from statloom.neighbors.exact import knn_join
from statloom.numerics.arrow import Features, make_batch_udf
from statloom.numerics.draws import resample_counts, uniforms_from_keys
from statloom.operators.aggregates import summarize
from statloom.operators.joins import expand_grid
from statloom.operators.sets import bind_rows
from statloom.session import checkpoint, keeps_only_result


@dataclass(frozen=True)
class KnnModel:
    """Predicts the mean ``y`` of the ``k`` nearest training rows, or the most frequent ``y`` if ``vote`` is set."""

    train: DataFrame
    key: str
    y: str
    features: Features
    k: int
    vote: bool = False

    def transform(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Add a ``prediction`` column. ``key`` must be unique in ``df`` and defaults to the training key column."""
        key = key or self.key
        neighbors = knn_join(
            df,
            self.train,
            self.key,
            self.features,
            self.k,
            carry=[self.y],
            query_key=key,
        )
        predictions = (knn_votes if self.vote else knn_means)(
            neighbors, [key], f"neighbor_{self.y}", [self.k]
        )
        return df.join(predictions.select(key, "prediction"), key, "left")


def _expand_by_neighbor_count(neighbors: DataFrame, sizes: Sequence[int]) -> DataFrame:
    return expand_grid(neighbors, n_neighbors=sizes).where(
        "neighbor_rank <= n_neighbors"
    )


def knn_means(
    neighbors: DataFrame, by: Sequence[str], value: str, sizes: Sequence[int]
) -> DataFrame:
    """Average ``value`` over the k nearest neighbours for each k in ``sizes``: ``(*by, n_neighbors, prediction)``."""
    return summarize(
        _expand_by_neighbor_count(neighbors, sizes),
        [*by, "n_neighbors"],
        prediction=avg(value),
    )


def knn_votes(
    neighbors: DataFrame, by: Sequence[str], label: str, sizes: Sequence[int]
) -> DataFrame:
    """Return the most frequent neighbour label (smallest on ties): ``(*by, n_neighbors, prediction, votes)``."""
    counts = summarize(
        _expand_by_neighbor_count(neighbors, sizes),
        [*by, "n_neighbors", label],
        _against=-count("*").cast("int"),
    )
    top_vote = F.min(struct("_against", label))
    return summarize(
        counts,
        [*by, "n_neighbors"],
        prediction=top_vote[label],
        votes=-top_vote["_against"],
    )


def kernel_knn_join(
    queries: DataFrame,
    base: DataFrame,
    key: str,
    features: Sequence[str],
    k: int,
    carry: Sequence[str] = (),
    kernel: str = "polynomial",
    degree: int = 2,
    gamma: float = 0.5,
) -> DataFrame:
    """Run an exact :func:`knn_join` using ``kernel_distance``, defined as K(a, a) - 2 K(a, b) + K(b, b).

    The "polynomial" kernel (a.b + 1) ** degree is a dot product of weighted monomials. The "linear" kernel a.b and
    the "radial" kernel exp(-gamma * |a - b| ** 2) rank neighbours in the same order as Euclidean distance.
    """
    sq_distance = col("distance") ** 2
    distances = {
        "linear": sq_distance,
        "polynomial": sq_distance,
        "radial": -2 * expm1(-gamma * sq_distance),
    }
    if kernel not in distances:
        raise ValueError(f"The kernel must be one of {list(distances)}.")
    search_cols = (
        _weighted_monomials(features, degree) if kernel == "polynomial" else features
    )
    return knn_join(queries, base, key, search_cols, k, carry=carry).withColumn(
        "kernel_distance", distances[kernel]
    )


def _weighted_monomials(features: Sequence[str], degree: int) -> list[Column]:
    terms = []
    for factors in list(combinations_with_replacement([None, *features], degree))[1:]:
        multinomial_coef = math.factorial(degree) / math.prod(
            map(math.factorial, Counter(factors).values())
        )
        terms.append(
            math.prod(
                (col(name) for name in factors if name),
                start=lit(math.sqrt(multinomial_coef)),
            )
        )
    return terms


@keeps_only_result
def knn_bias_variance(
    test: DataFrame,
    train: DataFrame,
    key: str,
    y: str,
    features: Features,
    sizes: Sequence[int],
    resamples: int,
    seed: int,
    reach: int | None = None,
) -> DataFrame:
    """Bootstrap the bias and variance of kNN regression: ``(key, n_neighbors, y, prediction, bias_sq, variance, mse)``.

    Resamples differ only in row multiplicities, so they share each test row's ``reach`` nearest neighbours.
    Test rows with too few of those neighbours in any resample are retried with ``reach`` doubled.
    """
    n_train = train.count()
    reach = reach or 2 * max(sizes) + 30
    results = []
    # Truncate the sampling keys to 53 bits so that conversion to double is lossless.
    keyed_train = train.withColumn("draw", shiftrightunsigned(key_hash(seed, key), 11))
    return_schema = "complete boolean, prediction array<double>, variance array<double>, mse array<double>"
    while True:
        neighbors = knn_join(test, keyed_train, key, features, reach, carry=[y, "draw"])
        neighbor_struct = struct(
            "neighbor_rank", col(f"neighbor_{y}").alias("y"), "neighbor_draw"
        )
        neighbor_lists = summarize(
            neighbors, [key, y], hits=sort_array(collect_list(neighbor_struct))
        )
        bootstrap_udf = make_batch_udf(
            partial(_bootstrap_errors, sizes, resamples, reach >= n_train),
            return_schema,
        )
        scored_df = checkpoint(
            neighbor_lists.select(
                key,
                y,
                bootstrap_udf(y, col("hits.y"), col("hits.neighbor_draw")).alias(
                    "fits"
                ),
            )
        )
        results.append(scored_df.where("fits.complete").select(key, y, "fits.*"))
        if not (incomplete_df := scored_df.where("not fits.complete")).count():
            break
        test = test.join(incomplete_df, key, "left_semi")
        reach = 2 * reach
    metrics_by_k = arrays_zip(
        lit(list(sizes)).alias("n_neighbors"), "prediction", "variance", "mse"
    )
    metrics_df = bind_rows(*results).select(key, y, inline(metrics_by_k))
    bias_sq = ((col("prediction") - col(y)) ** 2).alias("bias_sq")
    return metrics_df.select(
        key, "n_neighbors", y, "prediction", bias_sq, "variance", "mse"
    )


def _bootstrap_errors(
    sizes: Sequence[int],
    resamples: int,
    has_all: bool,
    actual: np.ndarray,
    y: np.ndarray,
    draws: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Compute bootstrap statistics from each row's neighbours, sorted by distance.

    Returns whether each row had enough neighbours, and the prediction mean, variance and MSE for each k in ``sizes``.
    """
    keys, key_indices = np.unique(draws.astype(np.int64), return_inverse=True)
    is_complete = np.ones(len(y), bool)
    predictions = np.empty((resamples, len(y), len(sizes)))
    for resample in range(resamples):
        counts = resample_counts(keys, resample)
        if has_all and not counts.any():
            counts[uniforms_from_keys(keys, resample).argmax()] = 1
        cum_counts = np.cumsum(counts[key_indices], axis=1)
        is_complete &= has_all | (cum_counts[:, -1] >= max(sizes))
        for index, k in enumerate(sizes):
            weights = np.diff(np.minimum(cum_counts, k), prepend=0)
            predictions[resample, :, index] = np.einsum(
                "ij,ij->i", weights, y
            ) / np.clip(cum_counts[:, -1], 1, k)
    errors = predictions - actual[:, None]
    return (
        is_complete,
        predictions.mean(axis=0),
        predictions.var(axis=0),
        (errors * errors).mean(axis=0),
    )
