"""Wrappers for MLlib random forests, classification trees and boosted trees that accept plain columns and labels."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import Classifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, lit

from statloom.numerics.arrow import Features, vector
from statloom.sources.tables import collect_bounded

ROWS_PER_TASK = 100_000
MIN_TASKS = 8


@dataclass(frozen=True)
class MllibModel:
    """A fitted MLlib model (None if there were no training rows) and, for classifiers, the sorted labels."""

    features: Features
    model: Model | None
    prediction_type: str = "double"
    labels: tuple[Any, ...] | None = None

    @property
    def importances(self) -> np.ndarray:
        """Feature importances, as each feature's fraction of the total impurity reduction."""
        return (
            np.empty(0)
            if self.model is None
            else self.model.featureImportances.toArray()
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``prediction`` and, for classifiers, the predicted label's probability as ``confidence``."""
        if self.model is None:
            scored = df
            prediction = lit(None)
            confidence = lit(None)
        else:
            scored = self.model.transform(
                df.withColumn("_features", array_to_vector(vector(self.features)))
            )
            prediction = col("prediction")
            confidence = array_max(vector_to_array("probability"))
            if self.labels:
                prediction = lit(list(self.labels))[prediction.cast("int")]
        extra_cols = (
            []
            if self.labels is None
            else [confidence.cast("double").alias("confidence")]
        )
        return scored.select(
            *df.columns,
            prediction.cast(self.prediction_type).alias("prediction"),
            *extra_cols,
        )


def fit_mllib(
    train: DataFrame,
    y: str,
    features: Features,
    estimator: Estimator,
    key: str,
    max_classes: int = 1_000,
) -> MllibModel:
    """Fit an estimator such as ``RandomForestClassifier(numTrees=50, seed=1)``, dropping rows with a missing y.

    MLlib resamples by row position, so the rows are first repartitioned and sorted by their unique key. The same seed
    then gives the same model regardless of file layout, and a retried task sees the same rows in the same order.
    Raises if there are more than ``max_classes`` labels, because every tree node stores a count per class.
    """
    labelled = train.dropna(subset=y)
    if isinstance(estimator, Classifier):
        class_counts = dict(
            collect_bounded(labelled.groupBy(y).count(), max_classes, "classes")
        )
        n_rows = sum(class_counts.values())
        labels = tuple(sorted(class_counts))
        label_type = dict(train.dtypes)[y]
        label_index = (
            array_position(lit(list(labels)).cast(f"array<{label_type}>"), col(y)) - 1.0
        )
        label = label_index.alias(
            "label",
            metadata={"ml_attr": {"type": "nominal", "num_vals": max(len(labels), 2)}},
        )
    else:
        n_rows = labelled.count()
        labels = None
        label_type = "double"
        label = col(y).cast("double").alias("label")
    if not n_rows:
        return MllibModel(features, None, label_type, labels)
    n_partitions = max(MIN_TASKS, n_rows // ROWS_PER_TASK)
    partitioned = labelled.select(
        key, label, vector(features).alias("_features")
    ).repartition(n_partitions, key)
    prepared = partitioned.sortWithinPartitions(key).select(
        "label", array_to_vector("_features").alias("_features")
    )
    return MllibModel(
        features,
        estimator.fit(prepared, {estimator.featuresCol: "_features"}),
        label_type,
        labels,
    )
