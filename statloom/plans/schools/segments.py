"""School segmentation: clustering and dimensionality reduction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from statloom.clustering import medoids, mixtures
from statloom.clustering.hierarchy import build_hierarchy
from statloom.clustering.kmeans import consensus, kmeans
from statloom.features.scaling import standardize
from statloom.functions.numeric import finite_or_null
from statloom.neighbors.exact import knn_join
from statloom.operators.columns import ends_with, resolve_selectors
from statloom.plans import DEFAULT_SEED
from statloom.plans.schools.inputs import (
    CORE_FEATURES,
    COORDINATE_COLUMNS,
    read_schools,
)
from statloom.reduction.impute import fit_imputer
from statloom.reduction.pca import fit_pca
from statloom.sources.tables import create_literal_table

PCA_FEATURES = (
    "n_pupils",
    "percent_english_language_learners",
    "percent_homeless",
    "local_funding_per_pupil",
    *CORE_FEATURES,
)


def _read_standardized_schools(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    columns = [*CORE_FEATURES, *extra_columns]
    return standardize(
        read_schools(spark, data_dir, columns).select("school", *columns), CORE_FEATURES
    )


def kmeans_elbow(
    spark: SparkSession, data_dir: str, max_clusters: int = 8, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run k-means with restarts for each k up to ``max_clusters`` to build an elbow curve."""
    runs = kmeans(
        _read_standardized_schools(spark, data_dir),
        "school",
        CORE_FEATURES,
        range(1, max_clusters + 1),
        seed,
    )
    return create_literal_table(
        spark,
        (
            (k, cluster_id, center.tolist(), int(size), wcss, run.wcss.sum())
            for k, run in runs.items()
            for cluster_id, (center, size, wcss) in enumerate(
                zip(run.assigned_to, run.sizes, run.wcss), start=1
            )
        ),
        "n_clusters int, cluster int, center array<double>, n_schools bigint, wcss double, total_wcss double",
    )


def poisson_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster primary schools into small and large by their enrolment in grades 1 and 2."""
    primary_schools = read_schools(spark, data_dir).where(
        "grade_01 > 0 and grade_02 > 0"
    )
    return mixtures.poisson_clusters(primary_schools, ["grade_01", "grade_02"]).select(
        "school", "cluster", "rate"
    )


def gaussian_mixture(
    spark: SparkSession, data_dir: str, components: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit a Gaussian mixture to free-lunch percentage and attendance.

    Returns each school's membership probabilities, cluster and log density.
    """
    features = CORE_FEATURES[:2]
    schools = read_schools(spark, data_dir, features)
    assignments = mixtures.gaussian_mixture(
        schools, "school", features, components, seed
    ).assign(schools, features)
    return assignments.selectExpr(
        "school",
        *(f"memberships[{i}] as p{i + 1}" for i in range(components)),
        "cluster",
        "log_density",
    )


def complete_linkage_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Merge micro-clusters of schools by complete linkage, and cut the dendrogram into ``clusters`` clusters."""
    schools = _read_standardized_schools(spark, data_dir)
    return (
        build_hierarchy(schools, "school", CORE_FEATURES, seed)
        .cut(schools, clusters)
        .drop(*CORE_FEATURES)
    )


def kmedoids(
    spark: SparkSession, data_dir: str, clusters: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run k-medoids with Manhattan distance, and assign each school to a medoid."""
    schools = _read_standardized_schools(spark, data_dir)
    return medoids.kmedoids(schools, "school", CORE_FEATURES, clusters, seed).drop(
        *CORE_FEATURES
    )


def consensus_clustering(
    spark: SparkSession,
    data_dir: str,
    clusters: int = 3,
    runs: int = 50,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure how often a school shares a k-means cluster with its four nearest map neighbours across resamples."""
    schools = _read_standardized_schools(spark, data_dir, *COORDINATE_COLUMNS)
    coords = schools.select("school", *COORDINATE_COLUMNS)
    pairs = knn_join(
        coords, coords, "school", COORDINATE_COLUMNS, 4, exclude_self=True
    ).select("school", "neighbor")
    return consensus(
        schools,
        "school",
        CORE_FEATURES,
        pairs,
        clusters,
        runs,
        iterations=10,
        seed=seed,
    )


def school_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on standardised school features, and return each component's loadings and explained variance ratio."""
    pca = fit_pca(read_schools(spark, data_dir, PCA_FEATURES), PCA_FEATURES, scale=True)
    components = zip(
        pca.loadings.T, pca.singular_values, pca.shares, np.cumsum(pca.shares)
    )
    return create_literal_table(
        spark,
        (
            (
                component_number,
                feature,
                loading,
                *summary,
                component_number <= pca.components_for(0.9),
            )
            for component_number, (loadings, *summary) in enumerate(components, start=1)
            for feature, loading in zip(PCA_FEATURES, loadings)
        ),
        """component int, feature string, loading double, singular_value double, share double,
           cumulative_share double, needed_for_90 boolean""",
    )


def pca_impute(
    spark: SparkSession, data_dir: str, rank: int = 1, iterations: int = 20
) -> DataFrame:
    """Impute missing class sizes from a low-rank approximation, for schools with at least one observed value."""
    schools = read_schools(spark, data_dir)
    columns = resolve_selectors(schools, ends_with("_average_class_size"))
    class_sizes = schools.select(
        "school", *(finite_or_null(c).alias(c) for c in columns)
    ).dropna("all", subset=columns)
    imputer = fit_imputer(class_sizes, columns, rank, iterations)
    imputed = imputer.transform(class_sizes.withColumn("reported", struct(*columns)))
    stack_args = ", ".join(
        f"'{name}', reported.{name} is null, {name}" for name in columns
    )
    long_df = imputed.selectExpr(
        "school",
        f"stack({len(columns)}, {stack_args}) as (column_name, was_missing, value)",
    )
    return long_df.where(col("column_name").isin(*imputer.columns))
