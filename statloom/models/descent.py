"""Linear models fitted by gradient descent.

Under squared loss, a batch's gradient depends only on its moments. One pass is therefore enough to compute every
update exactly, instead of scanning the table hundreds of times. For other losses, or design matrices too wide for a
Gram matrix, use :func:`full_batch_gradient_descent`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from statloom.functions import ColumnOrName, as_column
from statloom.functions.draws import key_hash
from statloom.models.linear import LinearModel
from statloom.numerics.arrow import Features
from statloom.numerics.blocks import Block, Blocks, elementwise_merge
from statloom.numerics.draws import uniforms_from_keys
from statloom.numerics.losses import Loss
from statloom.numerics.moments import Moments, block_moments, merge_moments
from statloom.numerics.quadratic import pseudo_inverse, warn_not_converged

# The automatic step size is 1 / (STEP_MARGIN * the largest Hessian eigenvalue), which keeps the loss decreasing.
STEP_MARGIN = 1.03
UPDATES_PER_CHUNK = 20_000


class DescentStep(NamedTuple):
    """The model at one gradient descent iteration and its mean loss over all rows."""

    model: LinearModel
    loss: float


class DescentSchedule(NamedTuple):
    """Each update subtracts step * gradient + decay * coefficients, until its L1 norm is below the tolerance."""

    step: float | None = None
    decay: float = 0.0
    tolerance: float = 1e-6
    max_updates: int = 500


def _run_gradient_descent(
    features: Features,
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    n_coefs: int,
    schedule: DescentSchedule,
) -> list[DescentStep]:
    coefs = np.zeros(n_coefs)
    update_norm = np.inf
    trace = []
    for _ in range(schedule.max_updates + 1):
        loss, gradient = objective(coefs)
        trace.append(DescentStep(LinearModel(features, coefs[0], coefs[1:]), loss))
        if update_norm < schedule.tolerance:
            return trace
        update = schedule.step * gradient + schedule.decay * coefs
        coefs = coefs - update
        update_norm = np.abs(update).sum()
    warn_not_converged("Gradient descent", schedule.max_updates)
    return trace


def _cross_products_with_intercept(moments: Moments) -> np.ndarray:
    """Return the mean cross-products of ``[1, *features, y]``."""
    mean = np.r_[1.0, moments.mean]
    return np.outer(mean, mean) + np.pad(moments.scatter, (1, 0)) / moments.weight


def gradient_descent_from_moments(
    features: Features, moments: Moments, schedule: DescentSchedule = DescentSchedule()
) -> list[DescentStep]:
    """Run full-batch gradient descent on half the MSE using the moments, starting at zero, and return the trace."""
    if not moments.n:
        return []
    gram = _cross_products_with_intercept(moments)
    step = schedule.step or 1 / (STEP_MARGIN * np.linalg.eigvalsh(gram[:-1, :-1])[-1])

    def compute_loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        return (
            LinearModel(features, coefs[0], coefs[1:]).mse(moments) / 2,
            gram[:-1, :-1] @ coefs - gram[:-1, -1],
        )

    return _run_gradient_descent(
        features, compute_loss_and_gradient, len(gram) - 1, schedule._replace(step=step)
    )


class Descent(NamedTuple):
    """The result of a gradient descent run."""

    step: float
    updates: int
    converged: bool
    coefficients: np.ndarray


def gradient_descent_from_factor(
    factor: np.ndarray, tolerance: float, max_updates: int
) -> Descent:
    """Run gradient descent on the sum of squared errors using the triangular factor of ``[X, y]``.

    Starts at zero and uses the automatic step size. The updates along each singular vector form a geometric series,
    so they are computed in vectorised chunks.
    """
    u, singular_values, vt = np.linalg.svd(factor[:, :-1], full_matrices=False)
    step = 1 / (STEP_MARGIN * singular_values[0] ** 2)
    first_update = step * singular_values * (factor[:, -1] @ u)
    log_ratios = np.log1p(-step * singular_values**2)
    coefs = np.zeros(vt.shape[1])
    for start in range(0, max_updates, UPDATES_PER_CHUNK):
        iterations = np.arange(start, min(start + UPDATES_PER_CHUNK, max_updates))
        updates = (first_update * np.exp(np.outer(iterations, log_ratios))) @ vt
        if len(converged_at := np.flatnonzero(np.abs(updates).sum(axis=1) < tolerance)):
            return Descent(
                step,
                start + converged_at[0] + 1,
                True,
                coefs + updates[: converged_at[0] + 1].sum(axis=0),
            )
        coefs += updates.sum(axis=0)
    warn_not_converged("Gradient descent", max_updates)
    return Descent(step, max_updates, False, coefs)


def full_batch_gradient_descent(
    train: DataFrame,
    y: ColumnOrName,
    features: Features,
    loss: Loss,
    schedule: DescentSchedule,
) -> list[DescentStep]:
    """Minimise any mean loss with an explicit step size. Each update takes one pass to aggregate a gradient vector."""
    if schedule.step is None:
        raise ValueError("Descent on a general loss needs an explicit step.")
    with Blocks(train, x=features, y=as_column(y).cast("double")) as blocks:

        def compute_loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
            def summarize_block(block: Block) -> tuple:
                losses, derivatives, _ = loss(block.y, coefs[0] + block.x @ coefs[1:])
                return (
                    len(losses),
                    losses.sum(),
                    np.r_[derivatives.sum(), derivatives @ block.x],
                )

            n, loss_sum, gradient_sum = blocks.fold(summarize_block)
            return loss_sum / n, gradient_sum / n

        n_features = blocks.fold(lambda block: block.x.shape[1], max)
        return (
            []
            if n_features is None
            else _run_gradient_descent(
                features, compute_loss_and_gradient, n_features + 1, schedule
            )
        )


def mini_batch_gradient_descent(
    train: DataFrame,
    y: str,
    features: Sequence[str],
    n_epochs: int,
    n_batches: int,
    seed: int,
) -> tuple[int, list[DescentStep]]:
    """Minimise squared error in mini-batches. Return the row count, and the model and MSE at epochs 0 to ``n_epochs``.

    Each epoch assigns the rows to new random batches. Duplicate rows are distributed round-robin so that a frequent
    row cannot dominate one batch. Steps are taken on whitened features and decay as 2 / (n_updates + 1).
    """
    distinct_rows = train.groupBy(*features, y).agg(count("*").alias("_copies"))

    def summarize_batches(block: Block) -> list[tuple]:
        base_count, remainder = np.divmod(block.w, n_batches)
        summaries = []
        for epoch in range(n_epochs):
            first_batch = (uniforms_from_keys(block.key, epoch) * n_batches).astype(int)
            for batch in range(n_batches):
                summaries.append(
                    block_moments(
                        block.x,
                        base_count + ((batch - first_batch) % n_batches < remainder),
                    )
                )
        return summaries

    blocks = Blocks(
        distinct_rows, x=[*features, y], w="_copies", key=key_hash(seed, *features, y)
    )
    batch_moments = [
        Moments(*summary)
        for summary in blocks.fold(summarize_batches, elementwise_merge(merge_moments))
        or []
    ]
    if not batch_moments:
        return 0, []
    total_moments = Moments.of_parts(batch_moments[:n_batches])
    centre = np.r_[total_moments.mean[:-1], 0.0]

    def compute_centred_gram(moments: Moments) -> np.ndarray:
        return _cross_products_with_intercept(
            moments._replace(mean=moments.mean - centre)
        )

    def make_trace_entry(coefs: np.ndarray) -> DescentStep:
        model = LinearModel(features, coefs[0] - centre[:-1] @ coefs[1:], coefs[1:])
        return DescentStep(model, model.mse(total_moments))

    preconditioner, _ = pseudo_inverse(compute_centred_gram(total_moments)[:-1, :-1])
    coefs, n_updates = np.zeros(len(preconditioner)), 0
    trace = [make_trace_entry(coefs)]
    for epoch_batches in batched(batch_moments, n_batches):
        for gram in (compute_centred_gram(batch) for batch in epoch_batches if batch.n):
            n_updates += 1
            max_step = 1 / (
                STEP_MARGIN
                * np.linalg.eigvals(preconditioner @ gram[:-1, :-1]).real.max()
            )
            coefs = coefs - min(max_step, 2 / (n_updates + 1)) * preconditioner @ (
                gram[:-1, :-1] @ coefs - gram[:-1, -1]
            )
        trace.append(make_trace_entry(coefs))
    return int(total_moments.weight), trace
