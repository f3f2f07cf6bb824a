"""One-vs-rest and one-vs-one linear classification. All binary classifiers share a few passes over the data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import combinations
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from statloom.numerics import losses
from statloom.numerics.arrow import Features, make_batch_udf
from statloom.numerics.blocks import Blocks
from statloom.numerics.newton import NewtonSolver, Problem

METHODS = ("one_vs_rest", "one_vs_one")


@dataclass(frozen=True)
class MulticlassModel:
    """A set of binary linear classifiers, one per class or class pair, each stored as a row of ``slopes``."""

    features: Features
    method: str
    label_type: str
    labels: tuple[Any, ...]
    intercepts: np.ndarray
    slopes: np.ndarray

    def before_projection(
        self, features: Features, mean: np.ndarray, loadings: np.ndarray
    ) -> MulticlassModel:
        """Convert a model fitted on ``(features - mean) @ loadings`` to an equivalent model on the raw features."""
        slopes = self.slopes @ loadings.T
        return replace(
            self,
            features=features,
            intercepts=self.intercepts - slopes @ mean,
            slopes=slopes,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column: the class with the highest score or most votes (smallest label on ties)."""
        if len(self.labels) < 2:
            return df.withColumn(
                "prediction", lit(next(iter(self.labels), None)).cast(self.label_type)
            )
        method = self.method
        labels = np.array(self.labels)
        intercepts = self.intercepts
        slopes = self.slopes

        def classify(x: np.ndarray) -> np.ndarray:
            scores = x @ slopes.T + intercepts
            if method == "one_vs_one":
                pos_one_hot, neg_one_hot = np.eye(len(labels))[
                    np.array(list(combinations(range(len(labels)), 2))).T
                ]
                scores = (scores >= 0) @ pos_one_hot + (scores < 0) @ neg_one_hot
            return labels[scores.argmax(axis=1)]

        return df.withColumn(
            "prediction", make_batch_udf(classify, self.label_type)(self.features)
        )


def _binary_row_selector(pos_label: Any, neg_label: Any = None) -> Callable:
    """Return a selector of rows and binary targets for ``pos_label`` vs. ``neg_label``, or vs. the rest if None."""
    if neg_label is None:
        return lambda block: (slice(None), block.group == pos_label)
    return lambda block: (
        (block.group == pos_label) | (block.group == neg_label),
        block.group == pos_label,
    )


def fit_multiclass(
    train: DataFrame,
    label: str,
    features: Features,
    l2: float,
    methods: Sequence[str] = METHODS,
    loss: losses.Loss = losses.logistic,
) -> dict[str, MulticlassModel]:
    """Fit L2-regularised binary classifiers for each method, ignoring rows with a missing label."""
    with Blocks(train.dropna(subset=label), x=features, group=label) as blocks:
        labels = tuple(blocks.fold_groups(lambda block: len(block.x)))
        solver = NewtonSolver(blocks)
        binary_tasks = {
            "one_vs_rest": [(name,) for name in labels],
            "one_vs_one": list(combinations(labels, 2)),
        }
        problems = [
            Problem(loss, l2, rows=_binary_row_selector(*classes))
            for method in methods
            for classes in binary_tasks[method]
        ]
        solutions = iter(solver.solve(problems, gain_tolerance=1e-3))
    label_type = dict(train.dtypes)[label]
    n_coefficients = len(solver.moments.mean) + 1
    models = {}
    for method in methods:
        coefficients = np.reshape(
            [next(solutions).coefficients for _ in binary_tasks[method]],
            (-1, n_coefficients),
        )
        models[method] = MulticlassModel(
            features,
            method,
            label_type,
            labels,
            coefficients[:, 0],
            coefficients[:, 1:],
        )
    return models
