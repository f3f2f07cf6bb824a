"""Vectorised special functions that NumPy lacks, such as normal tail probabilities."""

from __future__ import annotations

import math

import numpy as np

# Squared nodes and weights of the midpoint rule for erfc (Matta and Reichel 1971), exact to double precision.
ERFC_STEP = 0.5
ERFC_NODES = tuple(
    (node, 2 * ERFC_STEP / math.pi * math.exp(-node))
    for node in (((n + 0.5) * ERFC_STEP) ** 2 for n in range(12))
)


def normal_tail(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the standard normal log CDF ln Phi(z) and inverse Mills ratio phi(z) / Phi(z), both finite for any z."""
    x = np.abs(z) / math.sqrt(2)
    x_squared = x * x
    x_clipped = np.minimum(x, math.pi / ERFC_STEP)
    pole_correction = np.where(
        x > x_clipped,
        0.0,
        2
        * np.exp(x_clipped * x_clipped)
        / (1 + np.exp(2 * math.pi / ERFC_STEP * x_clipped)),
    )
    scaled_tail = (
        x * sum(weight / (x_squared + node) for node, weight in ERFC_NODES)
        + pole_correction
    ) / 2
    gaussian = np.exp(-x_squared)
    log_cdf = np.where(
        z < 0, np.log(scaled_tail) - x_squared, np.log1p(-scaled_tail * gaussian)
    )
    return log_cdf, np.where(
        z < 0, 1 / scaled_tail, gaussian / (1 - scaled_tail * gaussian)
    ) / math.sqrt(2 * math.pi)


def expit(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    exp_neg_abs = np.exp(-np.abs(log_odds))
    return np.where(log_odds < 0, exp_neg_abs, 1.0) / (1 + exp_neg_abs)


def posteriors(log_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise softmax and log-sum-exp of the log scores."""
    row_max = log_scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(log_scores - row_max)
    totals = exp_scores.sum(axis=1, keepdims=True)
    return exp_scores / totals, (row_max + np.log(totals))[:, 0]


def log_normal_density(
    points: np.ndarray, mean: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    """Evaluate the multivariate normal log density at each row of ``points``."""
    chol = np.linalg.cholesky(covariance)
    whitened = (points - mean) @ np.linalg.inv(chol).T
    return (
        -(np.einsum("ij,ij->i", whitened, whitened) + len(mean) * math.log(2 * math.pi))
        / 2
        - np.log(np.diag(chol)).sum()
    )
