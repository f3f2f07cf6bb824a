"""Loss functions for linear models. Each maps ``(y, score)`` to the loss and its first two derivatives w.r.t. score."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from statloom.numerics.special import normal_tail

Derivatives = tuple[np.ndarray, np.ndarray, np.ndarray]
Loss = Callable[[np.ndarray, np.ndarray], Derivatives]

# Maps a smoothing width to a smooth approximation of a nonsmooth loss; width 0 gives the exact loss.
NonsmoothLoss = Callable[[float], Loss]


def squared(y: np.ndarray, score: np.ndarray) -> Derivatives:
    """Compute half the squared error."""
    error = score - y
    return error * error / 2, error, np.ones_like(error)


def logistic(y: np.ndarray, score: np.ndarray) -> Derivatives:
    """Compute the negative log-likelihood of 0/1 labels under the logit link."""
    min_odds = np.exp(-np.abs(score))
    p_min = min_odds / (1 + min_odds)
    is_pos = score > 0
    return (
        np.log1p(min_odds) + (is_pos - y) * score,
        np.where(is_pos, 1 - y - p_min, p_min - y),
        p_min * (1 - p_min),
    )


def probit(y: np.ndarray, score: np.ndarray) -> Derivatives:
    """Compute the negative log-likelihood of 0/1 labels under the probit link."""
    sign = 2 * y - 1
    log_prob, hazard = normal_tail(sign * score)
    return -log_prob, -sign * hazard, hazard * (hazard + sign * score)


def cauchit(y: np.ndarray, score: np.ndarray) -> Derivatives:
    """Compute the negative log-likelihood of 0/1 labels under the Cauchy link. This loss is non-convex."""
    sign = 2 * y - 1
    angle = np.arctan2(1, -sign * score)
    denom = 1 + score * score
    hazard = 1 / (denom * angle)
    return (
        -np.log(angle / np.pi),
        -sign * hazard,
        hazard * (hazard + 2 * sign * score / denom),
    )


def poisson(y: np.ndarray, score: np.ndarray) -> Derivatives:
    """Compute half the Poisson deviance under the log link."""
    mean = np.exp(score)
    return y * (np.log(np.where(y > 0, y, 1.0)) - score) - y + mean, mean - y, mean


def gamma(y: np.ndarray, score: np.ndarray) -> Derivatives:
    """Compute half the Gamma deviance under the log link."""
    ratio = y * np.exp(-score)
    return ratio - 1 - np.log(y) + score, 1 - ratio, ratio


def soft_absolute(width: float) -> Loss:
    """Return the absolute error loss, smoothed within ``width`` of zero.

    The Hessian comes from a quadratic upper bound on the loss, so Newton steps are safe but may be conservative.
    """

    def loss(y: np.ndarray, score: np.ndarray) -> Derivatives:
        smooth_abs = np.hypot(score - y, width)
        return smooth_abs - width, (score - y) / smooth_abs, 1 / smooth_abs

    return loss


def _smooth_relu(u: np.ndarray, width: float) -> Derivatives:
    """Approximate max(u, 0) with a hyperbola that overestimates it by at most width / 2."""
    if not width:
        return np.maximum(u, 0), (u > 0).astype(np.float64), np.zeros_like(u)
    smooth_abs = np.hypot(u, width)
    return (
        (u + smooth_abs) / 2,
        (1 + u / smooth_abs) / 2,
        (width / smooth_abs) ** 2 / (2 * smooth_abs),
    )


def two_sided(
    under: float = 1.0, over: float = 1.0, margin: float = 0.0
) -> NonsmoothLoss:
    """Return a piecewise linear loss with separate weights for under- and overprediction beyond ``margin``.

    The defaults give the absolute loss, ``(q, 1 - q)`` gives the pinball loss for quantile q, and a positive margin
    gives the epsilon-insensitive loss.
    """

    def make_loss(width: float) -> Loss:
        def loss(y: np.ndarray, score: np.ndarray) -> Derivatives:
            low = _smooth_relu(y - score - margin, width)
            high = _smooth_relu(score - y - margin, width)
            return (
                under * low[0] + over * high[0],
                over * high[1] - under * low[1],
                under * low[2] + over * high[2],
            )

        return loss

    return make_loss


def huber(threshold: float) -> NonsmoothLoss:
    """Return the Huber loss, which is quadratic up to ``threshold`` and linear beyond it.

    The smoothing width only adds curvature, to stabilize early iterations.
    """

    def make_loss(width: float) -> Loss:
        def loss(y: np.ndarray, score: np.ndarray) -> Derivatives:
            error = score - y
            grad = np.clip(error, -threshold, threshold)
            clamped_abs_error = np.maximum(np.abs(error), threshold)
            tail_hess = (
                2 * threshold * _smooth_relu(clamped_abs_error, width / threshold)[2]
            )
            return (
                grad * (error - grad / 2),
                grad,
                np.where(clamped_abs_error > threshold, tail_hess, 1.0),
            )

        return loss

    return make_loss


def hinge(width: float) -> Loss:
    """Return the SVM hinge loss, max(0, 1 - sign * score), for 0/1 labels."""

    def loss(y: np.ndarray, score: np.ndarray) -> Derivatives:
        sign = 2 * y - 1
        value, grad, hess = _smooth_relu(1 - sign * score, width)
        return value, -sign * grad, hess

    return loss
