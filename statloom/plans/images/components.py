"""Dimensionality reduction of images with PCA and non-negative matrix factorisation (NMF)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit, posexplode, try_divide

from statloom.numerics.moments import moments
from statloom.operators.joins import expand_grid
from statloom.operators.ordering import top_k
from statloom.plans.images.inputs import FULL_INK, images
from statloom.reduction import pca
from statloom.reduction.nmf import fit_nmf
from statloom.session import checkpoint
from statloom.sources.tables import create_literal_table


def image_pca_reconstruction(
    spark: SparkSession, data_dir: str, components: int = 20
) -> DataFrame:
    """Return each image's first two PCA scores, retained sum of squares and squared reconstruction error."""
    images_df = images(spark, data_dir)
    projected_df = pca.fit_pca(images_df, "pixels", components).reconstruct(
        images_df, "pixels", with_rows=False
    )
    score_cols = (
        (get("scores", index) / FULL_INK).alias(f"score_{index + 1}")
        for index in (0, 1)
    )
    sum_sq_cols = (
        (col(name) / FULL_INK**2).alias(name) for name in ("kept", "sq_error")
    )
    return projected_df.select("image_id", *score_cols, *sum_sq_cols)


def image_pca_extremes(
    spark: SparkSession, data_dir: str, components: int = 2, top_n: int = 5
) -> DataFrame:
    """Find the highest- and lowest-scoring images on each leading uncentred principal component, keeping ties."""
    images_df = images(spark, data_dir)
    model = pca.fit_pca(images_df, "pixels", components, center=False)
    scores_df = images_df.select(
        "image_id", "label", posexplode(model.score_column("pixels"))
    )
    u = try_divide("col", lit(model.singular_values)[col("pos")])
    scaled_df = checkpoint(
        scores_df.select(
            (col("pos") + 1).alias("component"), "image_id", "label", u.alias("u")
        )
    )
    signed_df = expand_grid(scaled_df, side=["high", "low"]).withColumn(
        "reach", expr("if(side = 'high', u, -u)")
    )
    extremes_df = top_k(signed_df, "reach", top_n, ["component", "side"])
    return extremes_df.select("component", "side", "image_id", "label", "u", "place")


def image_power_components(
    spark: SparkSession, data_dir: str, components: int = 3
) -> DataFrame:
    """Compute the images' leading principal components by power iteration, without forming the covariance matrix."""
    model = pca.power_pca(images(spark, data_dir), "pixels", components)
    rows = (
        (
            index + 1,
            pixel,
            loading,
            model.singular_values[index] / FULL_INK,
            model.shares[index],
        )
        for (index, pixel), loading in np.ndenumerate(model.loadings.T)
    )
    return create_literal_table(
        spark,
        rows,
        "component int, pixel int, loading double, singular_value double, share double",
    )


def sparse_pca(
    spark: SparkSession, data_dir: str, components: int = 2, l1_bound: float = 5.0
) -> DataFrame:
    """Compute sparse principal components of the images, with an L1 bound on the pixel loadings."""
    sparse_components = pca.sparse_pca(
        moments(images(spark, data_dir), "pixels"), components, l1_bound
    )
    rows = (
        (component, pixel, loading, variance / FULL_INK**2)
        for component, (loadings, variance) in enumerate(sparse_components, start=1)
        for pixel, loading in enumerate(loadings)
    )
    return create_literal_table(
        spark, rows, "component int, pixel int, loading double, variance double"
    )


def image_nmf(spark: SparkSession, data_dir: str, factors: int = 10) -> DataFrame:
    """Factorise the images with NMF and return the basis vectors and per-image weights in long format."""
    images_df = images(spark, data_dir).where("array_min(pixels) >= 0")
    model = fit_nmf(images_df, "pixels", factors)
    basis_rows = (
        ("pixel", pixel, index + 1, value)
        for (index, pixel), value in np.ndenumerate(model.patterns)
    )
    exploded_df = images_df.select(
        "image_id", posexplode(model.weight_column("pixels"))
    )
    weights_df = exploded_df.select(
        lit("image"), "image_id", col("pos") + 1, col("col") / FULL_INK
    )
    return create_literal_table(
        spark, basis_rows, "kind string, item_id bigint, factor int, value double"
    ).union(weights_df)
