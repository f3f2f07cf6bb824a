"""Non-negative matrix factorisation by alternating least squares."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from statloom.numerics.arrow import Features, make_batch_udf
from statloom.numerics.blocks import Block, Blocks
from statloom.numerics.eigen import eigenpairs
from statloom.numerics.moments import moments_from_blocks
from statloom.numerics.quadratic import warn_not_converged

SWEEPS = 25


def _solve_nnls(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve gram @ b = rhs for b >= 0, all columns at once, by row-wise coordinate descent (Cichocki and Phan 2009)."""
    b = np.maximum(np.linalg.pinv(gram, 1e-10, hermitian=True) @ rhs, 0)
    for row in np.tile(np.flatnonzero(np.diag(gram) > 0), SWEEPS):
        b[row] = np.maximum(b[row] + (rhs[row] - gram[row] @ b) / gram[row, row], 0)
    return b


@dataclass(frozen=True)
class NmfModel:
    """Fitted NMF model. Each row of ``patterns`` is a non-negative, unit-norm component."""

    patterns: np.ndarray

    def weights(self, x: np.ndarray) -> np.ndarray:
        """Return the non-negative component weights that best reconstruct a block of rows."""
        return _solve_nnls(self.patterns @ self.patterns.T, self.patterns @ x.T).T

    def weight_column(self, features: Features) -> Column:
        """Return an array column of each row's component weights."""
        return make_batch_udf(self.weights, "array<double>")(features)


def fit_nmf(
    df: DataFrame,
    features: Features,
    k: int,
    tolerance: float = 2e-3,
    max_iterations: int = 200,
) -> NmfModel:
    """Fit ``k`` components to non-negative data until the relative decrease in squared error is below ``tolerance``.

    Each pass recomputes the row weights and aggregates the sufficient statistics for the component update, so no
    per-row state is kept between passes. Components are initialized from the positive part of the leading singular
    vectors.
    """
    with Blocks(df, x=features) as blocks:
        gram = moments_from_blocks(blocks).cross_products
        components = np.resize(np.maximum(eigenpairs(gram)[1].T, 0), (k, len(gram)))
        error = np.inf
        if not len(gram):
            return NmfModel(components)
        for _ in range(max_iterations):
            model = NmfModel(
                components
                / np.maximum(np.linalg.norm(components, axis=1, keepdims=True), 1e-300)
            )

            def compute_block_stats(
                block: Block, model: NmfModel = model
            ) -> tuple[np.ndarray, np.ndarray]:
                weights = model.weights(block.x)
                return weights.T @ weights, weights.T @ block.x

            weight_gram, cross_products = blocks.fold(compute_block_stats)
            previous_error = error
            error = np.trace(gram) + np.sum(
                (weight_gram @ model.patterns - 2 * cross_products) * model.patterns
            )
            if error >= (1 - tolerance) * previous_error or error <= 1e-12 * np.trace(
                gram
            ):
                break
            components = _solve_nnls(weight_gram, cross_products)
        else:
            warn_not_converged("The factorisation", max_iterations)
    return model
