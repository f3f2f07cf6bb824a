"""Kernel methods using the Nystroem approximation (Williams and Seeger 2001) to avoid the full kernel matrix."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, stddev_pop

from statloom.functions import ColumnOrName, as_column
from statloom.functions.draws import key_hash
from statloom.neighbors.centers import squared_distances
from statloom.numerics.arrow import Features, make_batch_udf, vector
from statloom.numerics.blocks import Block, Blocks
from statloom.numerics.draws import sample_weighted_rows
from statloom.operators.aggregates import summarize

LANDMARKS_PER_DRAW = 96


class Kernel(NamedTuple):
    """A kernel function: ``between`` computes the pairwise matrix K(A, B) and ``own`` the diagonal of K(A, A)."""

    between: Callable[[np.ndarray, np.ndarray], np.ndarray]
    own: Callable[[np.ndarray], np.ndarray]


def rbf_kernel(gamma: float) -> Kernel:
    """Return the RBF kernel exp(-gamma * |a - b| ** 2)."""
    return Kernel(
        lambda a, b: np.exp(-gamma * squared_distances(a, b)), lambda a: np.ones(len(a))
    )


def polynomial_kernel(degree: int, offset: float = 1.0) -> Kernel:
    """Return the polynomial kernel (a.b + offset) ** degree."""
    return Kernel(
        lambda a, b: (a @ b.T + offset) ** degree,
        lambda a: ((a * a).sum(axis=1) + offset) ** degree,
    )


@dataclass(frozen=True)
class KernelFeatures:
    """An explicit feature map whose dot products approximate a kernel, used to kernelise any linear model."""

    kernel: Kernel
    landmarks: np.ndarray
    whitening: np.ndarray

    @classmethod
    def spanning(
        cls, kernel: Kernel, landmarks: np.ndarray, precision: float = 1e-12
    ) -> KernelFeatures:
        """Build the lowest-rank feature map that reproduces the landmark kernel matrix to relative ``precision``."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.between(landmarks, landmarks))
        keep_mask = eigenvalues > precision * eigenvalues[-1]
        return cls(
            kernel,
            landmarks,
            eigenvectors[:, keep_mask] / np.sqrt(eigenvalues[keep_mask]),
        )

    def of(self, x: np.ndarray) -> np.ndarray:
        """Apply the feature map to a block of rows."""
        return self.kernel.between(x, self.landmarks) @ self.whitening

    def column(self, features: Features) -> Column:
        """Return the mapped features as an array column."""
        return make_batch_udf(self.of, "array<double>")(features)

    def unexplained(self, x: np.ndarray, mapped: np.ndarray) -> np.ndarray:
        """Return each row's approximation error on the kernel diagonal, given its ``mapped`` features."""
        return np.maximum(self.kernel.own(x) - np.einsum("ij,ij->i", mapped, mapped), 0)


@dataclass(frozen=True)
class KernelRidgeModel:
    """Predicts a weighted sum of landmark kernel values. If fitted on empty data, it has no basis and predicts null."""

    features: Features
    basis: KernelFeatures | None
    weights: np.ndarray

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column."""
        if self.basis is None:
            return df.withColumn("prediction", lit(None).cast("double"))
        pairwise_kernel = self.basis.kernel.between
        landmarks = self.basis.landmarks
        weights = self.weights
        predict = make_batch_udf(
            lambda x: pairwise_kernel(x, landmarks) @ weights, "double"
        )
        return df.withColumn("prediction", predict(self.features))


def _aggregate_duplicate_points(
    train: DataFrame, y: ColumnOrName, features: Features, seed: int
) -> Blocks:
    """Deduplicate feature vectors to save kernel evaluations; ``w`` is the row count and ``y`` the response sum."""
    points_df = train.select(
        vector(features).alias("x"), as_column(y).cast("double").alias("y")
    )
    # Hash at single precision for stable sampling: the low-order bits of a scaled feature depend on summation order.
    sampling_key = key_hash(seed, col("x").cast("array<float>"))
    return Blocks(
        summarize(points_df, ["x"], w=F.count("*"), y=F.sum("y")),
        x="x",
        w="w",
        y="y",
        key=sampling_key,
    )


def _iter_landmark_bases(blocks: Blocks, kernel: Kernel) -> Iterator[KernelFeatures]:
    """Yield growing bases, sampling new landmarks in proportion to the approximation error (Chen et al. 2022).

    Unlike uniform sampling, this also covers outliers.
    """
    samples = sample_weighted_rows(
        blocks,
        lambda block: [block.w * kernel.own(block.x)],
        LANDMARKS_PER_DRAW,
        stream=0,
    )
    basis = KernelFeatures.spanning(kernel, samples[0].x) if samples else None
    while basis:

        def compute_weights(
            block: Block, basis: KernelFeatures = basis
        ) -> list[np.ndarray]:
            return [block.w * basis.unexplained(block.x, basis.of(block.x))]

        count = len(basis.landmarks)
        (new_sample,) = sample_weighted_rows(
            blocks, compute_weights, max(LANDMARKS_PER_DRAW, count // 2), stream=count
        )
        basis = KernelFeatures.spanning(
            kernel, np.vstack([basis.landmarks, new_sample.x])
        )
        yield basis


def _should_stop(
    basis: KernelFeatures, error: float, tolerance: float, max_landmarks: int
) -> bool:
    if error > tolerance and len(basis.landmarks) >= max_landmarks:
        raise ValueError(
            f"{len(basis.landmarks)} landmarks leave an error of {error:.3g}; allow more or tolerate it."
        )
    return error <= tolerance


def fit_kernel_features(
    train: DataFrame,
    features: Features,
    kernel: Kernel,
    seed: int,
    tolerance: float = 5e-3,
    max_landmarks: int = 5_000,
) -> KernelFeatures | None:
    """Fit a kernel feature map for use with any linear model, or return None for empty input.

    Landmarks are added until the relative trace error of the kernel matrix over all rows is at most ``tolerance``.
    """
    with _aggregate_duplicate_points(train, lit(0), features, seed) as blocks:
        for attempt, candidate in enumerate(_iter_landmark_bases(blocks, kernel)):
            basis = KernelFeatures.spanning(
                kernel, candidate.landmarks, precision=tolerance / 50 / 4**attempt
            )

            def compute_traces(block: Block, basis: KernelFeatures = basis) -> tuple:
                return block.w @ basis.unexplained(
                    block.x, basis.of(block.x)
                ), block.w @ kernel.own(block.x)

            residual_trace, total_trace = blocks.fold(compute_traces)
            if _should_stop(
                basis, residual_trace / total_trace, tolerance, max_landmarks
            ):
                return basis
    return None


def fit_kernel_ridge(
    train: DataFrame,
    y: ColumnOrName,
    features: Features,
    kernel: Kernel,
    penalty: float,
    seed: int,
    tolerance: float = 5e-3,
    max_landmarks: int = 5_000,
) -> KernelRidgeModel:
    """Fit kernel ridge regression without an intercept on all rows, using a landmark approximation.

    Landmarks are added until the RMS change in training predictions is at most ``tolerance`` standard deviations of y.
    Raises ValueError if ``max_landmarks`` is reached before convergence.
    """
    y_std, y_max_abs = train.agg(stddev_pop(y), F.max(F.abs(y))).collect()[0]
    y_scale = max(y_std or 0, 1e-3 * (y_max_abs or 1))
    basis, weights = None, np.empty(0)
    with _aggregate_duplicate_points(train, y, features, seed) as blocks:
        for basis in _iter_landmark_bases(blocks, kernel):
            n, gram, rhs, prev_cross, prev_sum_sq = _normal_equations(
                blocks, basis, weights
            )
            solution = np.linalg.solve(gram + penalty * np.eye(len(gram)), rhs)
            weights = basis.whitening @ solution
            rms_change = np.sqrt(
                max(
                    solution @ gram @ solution
                    - 2 * solution @ prev_cross
                    + prev_sum_sq,
                    0,
                )
                / n
            )
            if _should_stop(basis, rms_change / y_scale, tolerance, max_landmarks):
                break
    return KernelRidgeModel(features, basis, weights)


def _normal_equations(
    blocks: Blocks, basis: KernelFeatures, prev_weights: np.ndarray
) -> list:
    """Aggregate the normal equations and the sums needed to measure the change from the previous fit.

    The landmarks for ``prev_weights`` must be a prefix of ``basis.landmarks``.
    """

    def compute_sums(block: Block) -> tuple:
        kernel_matrix = basis.kernel.between(block.x, basis.landmarks)
        mapped = kernel_matrix @ basis.whitening
        prev_pred = kernel_matrix[:, : len(prev_weights)] @ prev_weights
        weighted = mapped * np.sqrt(block.w)[:, None]
        return (
            block.w.sum(),
            weighted.T @ weighted,
            block.y @ mapped,
            (block.w * prev_pred) @ mapped,
            block.w @ prev_pred**2,
        )

    return blocks.fold(compute_sums)
