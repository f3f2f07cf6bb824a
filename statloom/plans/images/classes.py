"""Sign image classification and class separability metrics."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from statloom.evaluation.clusters import silhouette
from statloom.models.forests import fit_mllib
from statloom.models.multiclass import fit_multiclass
from statloom.neighbors.centers import class_means, squared_distances
from statloom.numerics.arrow import make_batch_udf
from statloom.operators.columns import append_struct_fields
from statloom.operators.reshape import pivot_longer
from statloom.plans import DEFAULT_SEED, report_findings
from statloom.plans.images.inputs import FULL_INK, images
from statloom.reduction.pca import fit_pca


def nearest_class_center(
    spark: SparkSession, data_dir: str, gamma: float = 0.05
) -> DataFrame:
    """Assign each image to the nearest class centroid and compute distances, cosine similarity and kernels to it."""
    images_df = images(spark, data_dir)
    means = class_means(images_df.where("split = 'train'"), "pixels", "label")
    labels = np.array(list(means))
    centroids = np.array(list(means.values())) / FULL_INK

    def compute_centroid_metrics(pixels: np.ndarray) -> tuple[np.ndarray, ...]:
        x = pixels / FULL_INK
        nearest_idx = squared_distances(x, centroids).argmin(axis=1)
        abs_diffs = np.abs(x - centroids[nearest_idx])
        norm_products = (
            np.linalg.norm(x, axis=1) * np.linalg.norm(centroids, axis=1)[nearest_idx]
        )
        distances = (
            np.einsum("ij,ij->i", abs_diffs, abs_diffs),
            abs_diffs.sum(axis=1),
            abs_diffs.max(axis=1),
        )
        return (
            labels[nearest_idx],
            *distances,
            np.count_nonzero(x, axis=1),
            np.einsum("ij,ij->i", x, centroids[nearest_idx]),
            norm_products,
        )

    schema = """nearest_label int, sq_distance double, l1_distance double, max_distance double, n_nonzero int,
                 dot double, lengths double"""
    metrics_df = append_struct_fields(
        images_df.where(lit(bool(means))),
        make_batch_udf(compute_centroid_metrics, schema)("pixels"),
    )
    return metrics_df.selectExpr(
        "image_id",
        "nearest_label",
        "sq_distance",
        "l1_distance",
        "max_distance",
        "n_nonzero",
        "try_divide(dot, lengths) as cosine",
        "pow(dot + 1, 2) as poly_kernel",
        f"exp(-{gamma!r}d * sq_distance) as rbf_kernel",
        "2 - 2 * rbf_kernel as kernel_distance",
    )


def image_multiclass(
    spark: SparkSession, data_dir: str, components: int = 50, penalty: float = 1.0
) -> DataFrame:
    """Classify the test images with one-vs-rest and one-vs-one logistic regression.

    The models are fitted on the training images' leading principal components, so they remain linear in the pixels.
    """
    images_df = images(spark, data_dir)
    train_df = images_df.where("split = 'train' and label is not null")
    test_df = images_df.where("split = 'test'")
    pca = fit_pca(train_df, "pixels", components)
    models = fit_multiclass(
        train_df, "label", pca.score_column("pixels"), l2=penalty * FULL_INK**2
    )
    for method, model in models.items():
        pixel_model = model.before_projection("pixels", pca.center, pca.loadings)
        test_df = pixel_model.transform(test_df).withColumnRenamed("prediction", method)
    predictions_df = pivot_longer(
        test_df.select("image_id", "label", *models),
        list(models),
        "method",
        "predicted",
    )
    return predictions_df.select("method", "image_id", "label", "predicted")


def image_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = 40,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Classify the test images with a random forest and report each pixel's feature importance."""
    images_df = images(spark, data_dir)
    estimator = RandomForestClassifier(
        numTrees=trees, maxDepth=10, maxBins=4, featureSubsetStrategy="sqrt", seed=seed
    )
    forest = fit_mllib(
        images_df.where("split = 'train'"), "label", "pixels", estimator, "image_id"
    )
    report_findings(spark, output_dir, "pixel_importance", forest.importances.tolist())
    predictions_df = forest.transform(images_df.where("split = 'test'"))
    return predictions_df.selectExpr(
        "image_id", "label", "prediction as predicted", "confidence"
    )


def silhouette_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each labelled image, treating classes as clusters."""
    silhouette_df = silhouette(images(spark, data_dir), "pixels", "label")
    distance_cols = (
        (col(name) / FULL_INK**2).alias(name)
        for name in ("own_distance", "other_distance")
    )
    return silhouette_df.select(
        "image_id", "label", "other_label", *distance_cols, "silhouette"
    )
