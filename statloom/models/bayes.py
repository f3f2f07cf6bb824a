"""Generative classifiers: Gaussian, Poisson and multinomial. Each is fitted by one aggregation per class."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    log,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from statloom.functions import total
from statloom.functions.probability import log_poisson_pmf, softmax
from statloom.numerics.arrow import Features, make_batch_udf
from statloom.numerics.blocks import MAX_GROUPS
from statloom.numerics.moments import Moments
from statloom.numerics.quadratic import pseudo_inverse
from statloom.numerics.special import log_normal_density, posteriors
from statloom.operators.aggregates import summarize
from statloom.operators.columns import append_struct_fields
from statloom.operators.joins import skewed_lookup_join
from statloom.session import checkpoint
from statloom.sources.tables import collect_bounded


def _predict_from_log_scores(
    log_scores: np.ndarray, labels: Sequence[Any]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's most probable label and posterior. Rows with no finite score get a null sentinel class."""
    no_finite_score = ~np.isfinite(log_scores).any(axis=1)
    probs, _ = posteriors(
        np.column_stack([log_scores, np.where(no_finite_score, 0.0, -np.inf)])
    )
    best_index = probs.argmax(axis=1)
    return np.array([*labels, None], object)[best_index], np.where(
        no_finite_score, np.nan, probs.max(axis=1)
    )


@dataclass(frozen=True)
class GaussianClassifier:
    """Gaussian classifier with a prior, mean and covariance per class, in label order."""

    features: Features
    label_type: str
    classes: dict[Any, tuple[float, np.ndarray, np.ndarray]]

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the most probable class as ``prediction``, and its ``posterior``. Ties go to the smallest label."""
        classes = self.classes

        def classify(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            scores = [
                math.log(prior) + log_normal_density(x, mean, cov)
                for prior, mean, cov in classes.values()
            ]
            return _predict_from_log_scores(
                np.reshape(scores, (len(classes), len(x))).T, list(classes)
            )

        prediction = make_batch_udf(
            classify, f"prediction {self.label_type}, posterior double"
        )(self.features)
        return append_struct_fields(df, prediction)


def build_gaussian_classifier(
    features: Features,
    class_moments: Mapping[Any, Moments],
    kind: str,
    label_type: str = "string",
    priors: Mapping[Any, float] | None = None,
) -> GaussianClassifier:
    """Build a classifier from ``moments_by_group_to_dict`` output, dropping classes with a singular covariance.

    "qda" uses per-class covariances, "lda" uses the pooled covariance, and "naive" uses its diagonal.
    The priors default to the class proportions.
    """
    total_weight = sum(moments.weight for moments in class_moments.values())
    pooled_cov = sum(
        moments.scatter / total_weight for moments in class_moments.values()
    )
    classes = {}
    for label, moments in class_moments.items():
        cov = {
            "qda": moments.scatter / moments.weight,
            "lda": pooled_cov,
            "naive": np.diag(np.diag(pooled_cov)),
        }[kind]
        if pseudo_inverse(cov)[1] == len(cov):
            classes[label] = (
                priors[label] if priors else moments.weight / total_weight,
                moments.mean,
                cov,
            )
    return GaussianClassifier(features, label_type, classes)


@dataclass(frozen=True)
class PoissonClassifier:
    """Poisson classifier with a prior and a rate vector per class, in label order."""

    counts: tuple[str, ...]
    label_type: str
    labels: tuple[Any, ...]
    priors: np.ndarray
    rates: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``prediction``, ``posterior`` and ``log_likelihood``; all null if every class has zero probability."""
        rates = lit(self.rates.tolist()).cast("array<array<double>>")
        log_likelihoods = F.transform(
            rates,
            lambda class_rates: total(
                log_poisson_pmf(name, class_rates[i])
                for i, name in enumerate(self.counts)
            ),
        )
        log_priors = lit(np.log(self.priors).tolist()).cast("array<double>")
        scored = df.withColumn("_fits", log_likelihoods).withColumn(
            "_scores", zip_with("_fits", log_priors, lambda a, b: a + b)
        )
        max_score = array_max("_scores")
        best_index = when(
            max_score > -math.inf, array_position("_scores", max_score) - 1
        ).cast("int")
        return scored.select(
            *df.columns,
            get(
                lit(list(self.labels)).cast(f"array<{self.label_type}>"), best_index
            ).alias("prediction"),
            when(best_index.isNotNull(), array_max(softmax("_scores"))).alias(
                "posterior"
            ),
            get("_fits", best_index).alias("log_likelihood"),
        )


def fit_poisson_classifier(
    train: DataFrame,
    label: str,
    counts: Sequence[str],
    priors: Mapping[Any, float] | None = None,
    max_classes: int = MAX_GROUPS,
) -> PoissonClassifier:
    """Fit independent Poisson rates per class on the labelled rows. Raise if ``max_classes`` is exceeded."""
    means = summarize(
        train.dropna(subset=label),
        [label],
        _n=count("*"),
        _rates=array(*map(avg, counts)),
    )
    classes = sorted(collect_bounded(means, max_classes, "classes"))
    weights = np.array(
        [priors[name] if priors else n for name, n, _ in classes], np.float64
    )
    rates = np.array([rates for _, _, rates in classes]).reshape(
        len(classes), len(counts)
    )
    labels = tuple(name for name, _, _ in classes)
    return PoissonClassifier(
        tuple(counts), dict(train.dtypes)[label], labels, weights / weights.sum(), rates
    )


@dataclass(frozen=True)
class MultinomialClassifier:
    """Multinomial naive Bayes with per-class log priors and a ``(word, log_frequencies)`` vocabulary of any size."""

    labels: tuple[Any, ...]
    log_priors: tuple[float | None, ...]
    words: DataFrame

    def score(self, documents: DataFrame, counts: DataFrame, key: str) -> DataFrame:
        """Append ``n_words`` (the in-vocabulary token count), per-class ``log_scores`` and ``prediction``.

        A class without training documents has a null score.
        """
        class_ids = range(len(self.labels))
        sums = {
            f"_sum_{i}": F.sum(col("n") * col("log_frequencies")[i]) for i in class_ids
        }
        matched_counts = skewed_lookup_join(
            counts, self.words, "word", array_max("log_frequencies")
        )
        log_likelihoods = summarize(matched_counts, [key], n_words=F.sum("n"), **sums)
        scores = array(
            *(
                zeroifnull(f"_sum_{i}") + lit(self.log_priors[i]).cast("double")
                for i in class_ids
            )
        )
        best_position = array_position("log_scores", array_max("log_scores")).cast(
            "int"
        )
        return (
            documents.join(log_likelihoods, key, "left")
            .select(
                *documents.columns,
                zeroifnull("n_words").alias("n_words"),
                scores.alias("log_scores"),
            )
            .withColumn(
                "prediction", try_element_at(lit(list(self.labels)), best_position)
            )
        )


def fit_multinomial_classifier(
    counts: DataFrame,
    labelled_docs: DataFrame,
    key: str,
    label: str,
    labels: Sequence[Any],
    smoothing: float = 0.0,
    priors: Mapping[Any, float] | None = None,
) -> MultinomialClassifier:
    """Fit per-class word frequencies from ``(key, word, n)`` counts and a table of training documents.

    Without smoothing, words with a zero count in any class are dropped, since one occurrence would rule that class out.
    """
    train = labelled_docs.where(col(label).isin(*labels)).select(key, label)
    count_exprs = {
        f"_uses_{i}": F.sum(when(col(label) == name, col("n")).otherwise(0)) + smoothing
        for i, name in enumerate(labels)
    }
    word_counts = summarize(counts.join(train, key), ["word"], **count_exprs)
    vocabulary = checkpoint(word_counts.where(array_min(array(*count_exprs)) > 0))
    class_totals = vocabulary.agg(*map(F.sum, count_exprs)).collect()[0]
    log_freqs = array(
        *(
            log(col(name) / (n_words or 1))
            for name, n_words in zip(count_exprs, class_totals)
        )
    )
    weights = priors or dict(train.groupBy(label).count().collect())
    log_priors = tuple(
        math.log(weights[name] / sum(weights.values())) if name in weights else None
        for name in labels
    )
    return MultinomialClassifier(
        tuple(labels),
        log_priors,
        vocabulary.select("word", log_freqs.alias("log_frequencies")),
    )
