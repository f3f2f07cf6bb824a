"""Expectation-maximization clustering: Gaussian mixtures (soft assignment) and Poisson clusters (hard assignment)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    lit,
    struct,
)

from statloom.clustering.kmeans import plus_plus_starts
from statloom.functions import total
from statloom.functions.draws import key_hash
from statloom.functions.probability import times_log
from statloom.numerics.arrow import Features, make_batch_udf
from statloom.numerics.blocks import Block, Blocks
from statloom.numerics.moments import moments_from_blocks
from statloom.numerics.quadratic import warn_not_converged
from statloom.numerics.special import log_normal_density, posteriors
from statloom.operators.aggregates import summarize
from statloom.operators.columns import append_struct_fields
from statloom.session import checkpoint

# Fraction of each feature's overall variance added to every component to keep it from collapsing to a point.
VARIANCE_FLOOR = 1e-6


@dataclass(frozen=True)
class GaussianMixture:
    """A Gaussian mixture model, defined by its component weights, means and covariances."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def explain(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the membership probabilities and log density for each row of ``x``."""
        log_densities = [
            log_normal_density(x, mean, cov)
            for mean, cov in zip(self.means, self.covariances)
        ]
        return posteriors(np.column_stack(log_densities) + np.log(self.weights))

    def assign(self, df: DataFrame, features: Features) -> DataFrame:
        """Append ``memberships``, ``log_density`` and ``cluster``, the 1-based index of the most likely component."""
        scores = make_batch_udf(
            self.explain, "memberships array<double>, log_density double"
        )(features)
        scored = append_struct_fields(df, scores)
        return scored.withColumn(
            "cluster",
            array_position("memberships", array_max("memberships")).cast("int"),
        )


def gaussian_mixture(
    df: DataFrame,
    key: str,
    features: Features,
    k: int,
    seed: int,
    restarts: int = 6,
    tolerance: float = 5e-4,
    max_iterations: int = 200,
) -> GaussianMixture:
    """Fit a Gaussian mixture with several restarts and return the fit with the highest likelihood.

    A restart converges when an iteration improves the mean log likelihood by less than ``tolerance``. Unlike MLlib's
    implementation, restarts share each pass over the data and initialization does not depend on partitioning.
    """
    with Blocks(df, x=features, key=key_hash(seed, key)) as blocks:
        moments = moments_from_blocks(blocks)
        variance_floor = VARIANCE_FLOOR * np.diag(
            np.where(moments.sd > 0, moments.sd**2, 1.0)
        )
        covariances = np.stack([moments.covariance / k + variance_floor] * k)
        initial_means = (
            np.resize(means, (k, len(variance_floor)))
            for means in plus_plus_starts(blocks, k, restarts)
        )
        mixtures = [
            GaussianMixture(np.full(k, 1 / k), means, covariances)
            for means in initial_means
        ]
        mean_log_likelihoods = np.full(len(mixtures), -np.inf)
        active = list(range(len(mixtures)))
        for _ in range(max_iterations):
            if not active:
                break
            current = {index: mixtures[index] for index in active}
            sums = blocks.fold(partial(_e_step_all, list(current.values())))
            for index, (log_likelihood, *sufficient_stats) in zip(current, sums):
                if log_likelihood / moments.n - mean_log_likelihoods[index] < tolerance:
                    active.remove(index)
                mean_log_likelihoods[index] = log_likelihood / moments.n
                mixtures[index] = _m_step(
                    mixtures[index], *sufficient_stats, variance_floor
                )
        else:
            warn_not_converged("The Gaussian mixture", max_iterations)
    return (
        mixtures[mean_log_likelihoods.argmax()]
        if mixtures
        else GaussianMixture(np.empty(0), np.empty(0), np.empty(0))
    )


def _e_step_all(mixtures: Sequence[GaussianMixture], block: Block) -> list[tuple]:
    return [_e_step(mixture, block.x) for mixture in mixtures]


def _e_step(mixture: GaussianMixture, x: np.ndarray) -> tuple:
    """Return the log likelihood and each component's sufficient statistics, centered on its current mean."""
    memberships, log_density = mixture.explain(x)
    deviations = x - mixture.means[:, None, :]
    weighted = deviations * memberships.T[:, :, None]
    return (
        log_density.sum(),
        memberships.sum(axis=0),
        weighted.sum(axis=1),
        weighted.mT @ deviations,
    )


def _m_step(
    mixture: GaussianMixture,
    counts: np.ndarray,
    sums: np.ndarray,
    products: np.ndarray,
    variance_floor: np.ndarray,
) -> GaussianMixture:
    counts = np.maximum(counts, 1e-12)
    shifts = sums / counts[:, None]
    covariances = (
        products / counts[:, None, None] - shifts[:, :, None] * shifts[:, None, :]
    )
    return GaussianMixture(
        counts / counts.sum(), mixture.means + shifts, covariances + variance_floor
    )


def poisson_clusters(df: DataFrame, count_cols: Sequence[str], k: int = 2) -> DataFrame:
    """Append ``cluster`` (1-based, by ascending rate) and its Poisson ``rate``, shared by all count columns.

    Rows are initialized in equal-width bins of their total, up to twice the mean total, then reassigned to the most
    likely cluster until convergence; ties go to the lower rate. Assignment depends only on a row's total, so the
    iterations run on the distinct totals.
    """
    row_total = col("_total")
    rows = df.withColumn(
        "_total", total(col(name).cast("double") for name in count_cols)
    )
    totals = checkpoint(rows.groupBy("_total").count())
    mean = F.sum(row_total * col("count")) / F.sum("count")
    overall_mean = totals.agg(mean).collect()[0][0] or 0.0
    cluster = 1 + total(
        (row_total > 2 * bin_idx / k * overall_mean).cast("int")
        for bin_idx in range(1, k)
    ).cast("int")
    rates = {}
    while True:
        rates_df = summarize(
            totals.withColumn("cluster", cluster),
            ["cluster"],
            rate=mean / len(count_cols),
        )
        previous_rates, rates = rates, dict(rates_df.collect())
        if all(
            math.isclose(rate, previous_rates.get(label, -1), rel_tol=1e-14)
            for label, rate in rates.items()
        ):
            break
        losses = {
            label: len(count_cols) * rate - times_log(row_total, lit(rate))
            for label, rate in rates.items()
        }
        candidates = (
            struct(loss.alias("misfit"), lit(label).alias("number"))
            for label, loss in losses.items()
        )
        cluster = array_min(array(*candidates))["number"]
    rate = lit([rates.get(label, math.nan) for label in range(1, k + 1)])[
        col("cluster") - 1
    ]
    return rows.withColumn("cluster", cluster).withColumn("rate", rate).drop("_total")
