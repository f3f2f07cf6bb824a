"""Newton's method for linear models, using one distributed pass per iteration.

Passes over the data dominate the cost at scale, so each pass updates a whole batch of problems on the same table,
such as the penalties and folds of a cross-validation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np

from statloom.numerics import quadratic
from statloom.numerics.blocks import Block, Blocks
from statloom.numerics.losses import NonsmoothLoss, Loss
from statloom.numerics.moments import moments_from_blocks

MAX_PASSES = 100
STEP_TOLERANCE = 1e-8
FLAT_CURVATURE = 1e-11

# Smoothing is reduced in stages until a nonsmooth loss is provably within this relative tolerance of its minimum.
NONSMOOTH_TOLERANCE = 5e-4
SMOOTHING_DECAY = 6
MAX_SMOOTHING_STAGES = 12
PERTURBATION_SIZE = 0.01


def all_rows(block: Block) -> tuple[slice | np.ndarray, np.ndarray]:
    """Select every row of the block, using its field ``y`` as the response."""
    return slice(None), block.y


@dataclass(frozen=True)
class Problem:
    """Minimise sum(loss) + l2 * sum(b ** 2) + l1 * sum(|b|) over the slopes b and an unpenalised intercept.

    ``l1`` may also be a matrix D, for the penalty sum(|D b|). ``rows`` returns a block's row selection and its
    unfiltered response. ``start`` holds the initial intercept followed by the slopes, and is padded with zeros.
    """

    loss: Loss | NonsmoothLoss
    l2: float = 0.0
    l1: float | np.ndarray = 0.0
    rows: Callable[[Block], tuple[slice | np.ndarray, np.ndarray]] = all_rows
    start: Sequence[float] = ()


@dataclass(frozen=True)
class Solution:
    """The fitted intercept and slopes, with the row count, total loss and inverse Hessian of the loss at that point.

    ``identified`` is false if there is no unique finite minimum, as with separable classes or collinear features.
    """

    coefficients: np.ndarray
    n: int
    loss: float
    covariance: np.ndarray
    identified: bool


def _smooth_problem(problem: Problem, width: float, start: Sequence[float]) -> Problem:
    return replace(problem, loss=problem.loss(width), start=start)


class NewtonSolver:
    """Solves problems on blocks with the fields ``x``, ``y`` and optionally the row weights ``w``."""

    def __init__(self, blocks: Blocks, n_features: int = 0):
        self._blocks = blocks
        self.moments = moments_from_blocks(blocks, n_features)
        sd = np.sqrt(np.diag(self.moments.scatter) / (self.moments.weight or 1))
        self._mean = np.nan_to_num(self.moments.mean)
        self._scale = np.where(sd > 0, sd, 1.0)
        self._unscale = np.diag(np.r_[1.0, 1 / self._scale])
        self._unscale[0, 1:] = -self._mean / self._scale

    def solve(
        self, problems: Sequence[Problem], gain_tolerance: float = 0.0
    ) -> list[Solution]:
        """Minimise smooth losses to full precision, or until the predicted relative gain is below the tolerance."""
        if not self.moments.n:
            nan_matrix = np.full_like(self._unscale, np.nan)
            return [
                Solution(nan_matrix[0], 0, np.nan, nan_matrix, False) for _ in problems
            ]
        states = [
            _NewtonState(problem, self._unscale, gain_tolerance) for problem in problems
        ]
        for _ in range(MAX_PASSES):
            if not (active := [state for state in states if not state.done]):
                break
            self._advance(active)
        if not all(state.done for state in states):
            quadratic.warn_not_converged("Newton's method", MAX_PASSES)
        return [state.solution() for state in states]

    def solve_kinked(self, problems: Sequence[Problem]) -> list[Solution]:
        """Minimise nonsmooth convex losses to within ``NONSMOOTH_TOLERANCE`` by progressively reducing smoothing.

        After each stage, one pass estimates how the optimal objective and coefficients change with the smoothing
        width. The optimal objective is convex in the width, so its tangent gives a lower bound on the unsmoothed
        minimum. A problem has converged when its unsmoothed objective is close to that bound. Otherwise, the
        coefficients are linearly extrapolated to warm-start the next stage.
        """
        if not self.moments.n:
            return self.solve(problems)
        starts = [problem.start for problem in problems]
        best_states = self._probe(
            [_smooth_problem(problem, 0.0, problem.start) for problem in problems]
        )
        widths = {
            index: state.loss / state.n / 4
            for index, state in enumerate(best_states)
            if state.loss > 0
        }
        for _ in range(MAX_SMOOTHING_STAGES):
            if not widths:
                break
            smoothed_problems = [
                _smooth_problem(problems[index], width, starts[index])
                for index, width in widths.items()
            ]
            probes = [
                _smooth_problem(
                    problems[index], factor * widths[index], fit.coefficients
                )
                for index, fit in zip(
                    widths, self.solve(smoothed_problems, NONSMOOTH_TOLERANCE / 25)
                )
                for factor in (0.0, 1.0, 1.0 + PERTURBATION_SIZE)
            ]
            for index, (unsmoothed, smoothed, perturbed) in zip(
                list(widths), batched(self._probe(probes), 3)
            ):
                best_states[index] = unsmoothed
                lower_bound = (
                    smoothed.objective
                    - (perturbed.objective - smoothed.objective) / PERTURBATION_SIZE
                )
                if (
                    unsmoothed.objective - max(lower_bound, 0)
                    <= NONSMOOTH_TOLERANCE * unsmoothed.objective
                ):
                    del widths[index]
                    continue
                widths[index] /= SMOOTHING_DECAY
                sensitivity = (perturbed.trial - smoothed.trial) / PERTURBATION_SIZE
                starts[index] = self._unscale @ (
                    smoothed.trial - (1 - 1 / SMOOTHING_DECAY) * sensitivity
                )
        if widths:
            quadratic.warn_not_converged("The smoothing of kinks", MAX_SMOOTHING_STAGES)
        return [replace(state.solution(), identified=True) for state in best_states]

    def _probe(self, problems: Sequence[Problem]) -> list[_NewtonState]:
        """Evaluate each problem at its starting point and propose a step, in a single pass."""
        states = [_NewtonState(problem, self._unscale, 0.0) for problem in problems]
        self._advance(states)
        return states

    def _advance(self, states: Sequence[_NewtonState]) -> None:
        """Aggregate the loss, gradient and Hessian at every trial point in a single pass, then update the states."""
        mean, scale = self._mean, self._scale
        trials = [
            (state.problem.loss, state.problem.rows, state.trial) for state in states
        ]

        def evaluate_block(block: Block) -> list:
            design = np.column_stack([np.ones(len(block.x)), (block.x - mean) / scale])
            weights = getattr(block, "w", design[:, 0])
            results = []
            with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
                for loss, select_rows, trial in trials:
                    rows, y = select_rows(block)
                    x, w = design[rows], weights[rows]
                    value, slope, curvature = loss(
                        np.asarray(y[rows], np.float64), x @ trial
                    )
                    results.append(
                        (w.sum(), w @ value, (w * slope) @ x, x.T * (w * curvature) @ x)
                    )
            return results

        for state, totals in zip(states, self._blocks.fold(evaluate_block)):
            state.advance(*totals)


class _NewtonState:
    """Damped Newton state for one problem, on standardised features. ``unscale`` maps back to the original scale.

    ``point`` is the best iterate so far, ``trial`` is the next one to evaluate, and ``gain`` is the predicted
    decrease in the objective at ``trial``.
    """

    def __init__(self, problem: Problem, unscale: np.ndarray, gain_tolerance: float):
        self.problem = problem
        self.unscale = unscale
        self.gain_tolerance = gain_tolerance
        penalty_scale = np.r_[0.0, np.diag(unscale)[1:]]
        self.ridge = 2 * problem.l2 * penalty_scale**2
        self.lasso = (
            problem.l1 @ unscale[1:]
            if np.ndim(problem.l1)
            else problem.l1 * penalty_scale
        )
        start = np.pad(problem.start, (0, len(unscale) - len(problem.start)))
        self.point = self.trial = np.linalg.solve(unscale, start)
        self.objective = np.inf
        self.gain = np.inf
        self.units = None
        self.done = False
        self.unique = False
        self.n = 0
        self.loss = np.nan
        self.curvature = np.zeros_like(unscale)

    def penalty(self, point: np.ndarray) -> float:
        l1_terms = self.lasso @ point if self.lasso.ndim == 2 else self.lasso * point
        return self.ridge @ point**2 / 2 + np.abs(l1_terms).sum()

    def advance(
        self, n: float, loss: float, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        """Accept the trial point and propose the next one, or backtrack, given the aggregated loss and derivatives."""
        objective = loss + self.penalty(self.trial)
        if np.isfinite(hessian).all() and objective <= self.objective + 1e-11 * abs(
            self.objective
        ):
            self.point = self.trial
            self.objective = objective
            self.n = n
            self.loss = loss
            self.curvature = hessian
            self.trial = self._minimise_model(
                gradient + self.ridge * self.point, hessian + np.diag(self.ridge)
            )
            self.gain = (
                self.penalty(self.point)
                - self.penalty(self.trial)
                - gradient @ (self.trial - self.point)
            )
            self.done = 0 <= self.gain < self.gain_tolerance * objective
        else:
            increase = objective - self.objective
            step_scale = (
                np.clip(self.gain / (2 * (increase + self.gain)), 0.02, 0.5)
                if np.isfinite(increase)
                else 0.02
            )
            self.trial = self.point + step_scale * (self.trial - self.point)
            self.gain = step_scale * self.gain
        if np.abs(self.trial - self.point).max() <= STEP_TOLERANCE * (
            1 + np.abs(self.point).max()
        ):
            self.point, self.done = self.trial, True

    def _minimise_model(self, gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        """Return the minimiser of the local quadratic model.

        The Hessian is scaled by its initial diagonal, so a diverging direction shows up as near-zero curvature.
        Eigenvalues are taken in absolute value, which keeps the step a descent direction for non-convex losses.
        """
        if self.units is None:
            self.units = np.sqrt(np.where(np.diag(hessian) > 0, np.diag(hessian), 1.0))
        scaled_hessian = hessian / np.outer(self.units, self.units)
        eigvals, eigvecs = np.linalg.eigh(scaled_hessian)
        nonzero = np.abs(eigvals) > FLAT_CURVATURE
        self.unique = nonzero.all()
        if not self.lasso.any() or scaled_hessian[0, 0] <= FLAT_CURVATURE:
            step = (
                eigvecs[:, nonzero]
                / np.abs(eigvals[nonzero])
                @ eigvecs[:, nonzero].T
                @ (gradient / self.units)
            )
            return self.point - step / self.units
        if self.lasso.ndim == 2:
            return quadratic.solve_generalized_lasso(
                hessian, hessian @ self.point - gradient, self.lasso
            )
        active = (self.point != 0) | (np.abs(gradient) >= self.lasso * (1 - 1e-6))
        self.unique = (
            np.linalg.eigvalsh(scaled_hessian[np.ix_(active, active)])[0]
            > FLAT_CURVATURE
        )
        return quadratic.lasso(
            hessian, hessian @ self.point - gradient, self.lasso, self.point
        )

    def solution(self) -> Solution:
        covariance = (
            self.unscale @ quadratic.pseudo_inverse(self.curvature)[0] @ self.unscale.T
        )
        return Solution(
            self.unscale @ self.point,
            int(self.n),
            self.loss,
            covariance,
            bool(self.done and self.unique),
        )
