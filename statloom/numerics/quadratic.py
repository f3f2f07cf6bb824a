"""Solvers that minimise b'Hb / 2 - c'b with optional penalties or constraints. H and c are aggregated from the data."""

from __future__ import annotations

import warnings

import numpy as np

# Directions whose variance, on the correlation scale, is below this are treated as linearly dependent.
RANK_TOLERANCE = 1e-11
MAX_SWEEPS = 20_000


class ConvergenceWarning(UserWarning):
    """A solver reached its iteration limit without converging."""


def warn_not_converged(solver_name: str, max_iterations: int) -> None:
    """Warn that a solver stopped at its iteration limit."""
    warnings.warn(
        f"{solver_name} did not converge in {max_iterations} iterations.",
        ConvergenceWarning,
        stacklevel=3,
    )


def pseudo_inverse(
    gram: np.ndarray, tolerance: float = RANK_TOLERANCE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Moore-Penrose inverse and the rank of a Gram matrix, or of each matrix in a stack.

    The rank is computed on the correlation scale, so that it does not depend on the columns' units.
    """
    if not gram.shape[-1]:
        return gram, np.zeros(gram.shape[:-2], int)
    diagonal = np.diagonal(gram, axis1=-2, axis2=-1)
    scale = np.sqrt(np.where(diagonal > 0, diagonal, 1.0))[..., None]
    eigvals, eigvecs = np.linalg.eigh(gram / scale / scale.mT)
    nonzero = eigvals > tolerance
    eigvecs = eigvecs / scale
    inverse = eigvecs / np.where(nonzero, eigvals, np.inf)[..., None, :] @ eigvecs.mT
    if not nonzero.all():
        null_space = np.linalg.qr(eigvecs).Q * ~nonzero[..., None, :]
        range_projector = np.eye(gram.shape[-1]) - null_space @ null_space.mT
        inverse = range_projector @ inverse @ range_projector
    return inverse, nonzero.sum(axis=-1)


def solve(hessian: np.ndarray, linear: np.ndarray) -> np.ndarray:
    """Return the unconstrained minimiser, using a tight rank tolerance so a tiny ridge penalty in H still applies."""
    return pseudo_inverse(hessian, tolerance=1e-14)[0] @ linear


def soft_threshold(values: np.ndarray, threshold: float | np.ndarray) -> np.ndarray:
    """Shrink values toward zero by the threshold. Values within the threshold become exactly zero."""
    return values - np.clip(values, -threshold, threshold)


def lasso(
    hessian: np.ndarray,
    linear: np.ndarray,
    penalties: np.ndarray,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Minimise the quadratic with the L1 penalty sum(penalties * |b|).

    Coordinate descent finds the signs (Friedman et al. 2010), then a linear solve refines the active coefficients.
    """
    b = np.zeros(len(linear)) if start is None else start.copy()
    kkt_tolerance = 1e-11 * np.abs(linear).max(initial=0)
    for _ in range(MAX_SWEEPS):
        for j in np.flatnonzero(np.diag(hessian) > 0):
            b[j] = (
                soft_threshold(
                    linear[j] - hessian[j] @ b + hessian[j, j] * b[j], penalties[j]
                )
                / hessian[j, j]
            )
        active = np.flatnonzero(b)
        active_residual = (linear - hessian @ b)[active] - penalties[active] * np.sign(
            b[active]
        )
        candidate = b.copy()
        candidate[active] += (
            pseudo_inverse(hessian[np.ix_(active, active)])[0] @ active_residual
        )
        residual = linear - hessian @ candidate
        residual[active] -= penalties[active] * np.sign(candidate[active])
        if np.all(
            np.abs(residual) <= np.where(candidate == 0, penalties, 0) + kkt_tolerance
        ):
            return candidate
    warn_not_converged("Coordinate descent", MAX_SWEEPS)
    return b


def group_lasso(hessian: np.ndarray, linear: np.ndarray, penalty: float) -> np.ndarray:
    """Minimise the quadratic plus ``penalty`` times the sum of the row L2 norms of b, a matrix shaped like ``linear``."""
    b = np.zeros_like(linear)
    for _ in range(MAX_SWEEPS):
        previous = b.copy()
        for j in np.flatnonzero(np.diag(hessian) > 0):
            partial_residual = linear[j] - hessian[j] @ b + hessian[j, j] * b[j]
            norm = np.linalg.norm(partial_residual)
            b[j] = (
                partial_residual * (1 - penalty / norm) / hessian[j, j]
                if norm > penalty
                else 0.0
            )
        if np.abs(b - previous).max() <= 1e-13 * np.abs(b).max():
            return b
    warn_not_converged("Block coordinate descent", MAX_SWEEPS)
    return b


def solve_box_constrained(
    hessian: np.ndarray,
    linear: np.ndarray,
    low: float,
    high: float,
    total: float | None = None,
) -> np.ndarray:
    """Minimise the quadratic subject to low <= b <= high and optionally sum(b) = total (exact active-set method)."""
    size = len(linear)
    scale = np.abs(hessian).max(initial=0) or 1.0
    hessian, linear = hessian / scale, linear / scale
    b = np.zeros(size) if total is None else np.full(size, total / size)
    free = np.ones(size, bool)
    for _ in range(MAX_SWEEPS):
        directions = np.eye(size)[:, free]
        if total is not None:
            directions = directions[:, 1:] - directions[:, :1]
        reduced_hessian = directions.T @ hessian @ directions
        step = (
            directions
            @ np.linalg.lstsq(
                reduced_hessian, directions.T @ (linear - hessian @ b), rcond=1e-14
            )[0]
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            step_limits = np.where(
                step == 0, np.inf, (np.where(step < 0, low, high) - b) / step
            )
        if step_limits.min(initial=np.inf) < 1:
            blocking_index = step_limits.argmin()
            b = np.clip(b + step_limits[blocking_index] * step, low, high)
            b[blocking_index] = low if step[blocking_index] < 0 else high
            free[blocking_index] = False
            continue
        b += step
        residual = linear - hessian @ b
        residual -= residual[free].mean() if total is not None else 0.0
        kkt_violations = np.where(free, 0.0, np.where(b == low, residual, -residual))
        if kkt_violations.max(initial=0) <= 1e-13 * (1 + np.abs(linear).max(initial=0)):
            return b
        free[kkt_violations.argmax()] = True
    warn_not_converged("The active-set search", MAX_SWEEPS)
    return b


def solve_generalized_lasso(
    hessian: np.ndarray, linear: np.ndarray, contrasts: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic plus sum(|contrasts @ b|) via the box-constrained dual (Tibshirani and Taylor 2011).

    A singular H is handled by proximal steps, each of which slightly penalises distance from the previous iterate.
    """
    size = len(linear)
    proximal_weight = (
        0.0
        if pseudo_inverse(hessian)[1] == size
        else 1e-7 * (np.trace(hessian) / size or 1.0)
    )
    inverse = np.linalg.inv(hessian + proximal_weight * np.eye(size))
    b = np.zeros(size)
    for _ in range(MAX_SWEEPS):
        rhs, previous = linear + proximal_weight * b, b
        dual = solve_box_constrained(
            contrasts @ inverse @ contrasts.T, contrasts @ inverse @ rhs, -1.0, 1.0
        )
        b = inverse @ (rhs - contrasts.T @ dual)
        if not proximal_weight or np.abs(b - previous).max() <= 1e-8 * (
            1e-3 + np.abs(b).max()
        ):
            return b
    warn_not_converged("The proximal search", MAX_SWEEPS)
    return b
