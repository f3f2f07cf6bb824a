"""Spatial analysis of schools: nearest-neighbour search, k-NN models and clustering."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, lit

from statloom.clustering import density
from statloom.evaluation.tuning import Trial, trials_to_dataframe
from statloom.functions.numeric import finite_or_null, is_finite
from statloom.models import knn
from statloom.neighbors.exact import knn_join, radius_join
from statloom.neighbors.graphs import connected_components
from statloom.operators.aggregates import summarize
from statloom.operators.joins import expand_grid
from statloom.operators.sets import bind_rows
from statloom.plans import DEFAULT_SEED
from statloom.plans.schools.inputs import COORDINATE_COLUMNS, is_held_out, read_schools
from statloom.sources.tables import build_grid


def _read_schools_with_coordinates(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    return read_schools(spark, data_dir, COORDINATE_COLUMNS).select(
        "school", *COORDINATE_COLUMNS, *extra_cols
    )


def nearest_schools(
    spark: SparkSession, data_dir: str, neighbors: int = 4
) -> DataFrame:
    """Build the exact k-nearest-neighbour graph of schools, excluding self-matches."""
    schools_df = _read_schools_with_coordinates(spark, data_dir)
    return knn_join(
        schools_df,
        schools_df,
        "school",
        COORDINATE_COLUMNS,
        neighbors,
        exclude_self=True,
    ).drop(*COORDINATE_COLUMNS)


def schools_within_radius(
    spark: SparkSession, data_dir: str, radius: float = 1500.0
) -> DataFrame:
    """Return all pairs of schools within the given radius of each other."""
    return radius_join(
        _read_schools_with_coordinates(spark, data_dir),
        "school",
        COORDINATE_COLUMNS,
        radius,
    )


def knn_regression(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = (1, 10)
) -> DataFrame:
    """Predict each school's free-lunch percentage as the mean over the k nearest other schools with a known value."""
    schools_df = _read_schools_with_coordinates(
        spark, data_dir, "percent_free_lunch"
    ).withColumn("actual", finite_or_null("percent_free_lunch"))
    reference_df = schools_df.where("actual is not null")
    query_df = schools_df.select("school", *COORDINATE_COLUMNS)
    neighbors_df = knn_join(
        query_df,
        reference_df,
        "school",
        COORDINATE_COLUMNS,
        max(sizes),
        exclude_self=True,
        carry=["actual"],
    )
    predictions_df = knn.knn_means(neighbors_df, ["school"], "neighbor_actual", sizes)
    return expand_grid(schools_df.select("school", "actual"), n_neighbors=sizes).join(
        predictions_df, ["school", "n_neighbors"], "left"
    )


def knn_bias_variance(
    spark: SparkSession,
    data_dir: str,
    sizes: Sequence[int] = (1, 5, 10),
    resamples: int = 500,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Decompose the k-NN prediction error for free-lunch percentage into squared bias and variance."""
    schools_df = (
        _read_schools_with_coordinates(spark, data_dir, "percent_free_lunch")
        .toDF("school", *COORDINATE_COLUMNS, "actual")
        .where(is_finite("actual"))
    )
    test_df = schools_df.where(is_held_out())
    train_df = schools_df.where(~is_held_out())
    bias_variance_df = knn.knn_bias_variance(
        test_df,
        train_df,
        "school",
        "actual",
        COORDINATE_COLUMNS,
        sizes,
        resamples,
        seed,
    )
    return bias_variance_df.withColumnRenamed("prediction", "mean_prediction")


def knn_error_curve(
    spark: SparkSession, data_dir: str, max_neighbors: int = 20
) -> DataFrame:
    """Compute the training and test error of a k-NN district type classifier for each k.

    A quarter of the schools are held out for testing by MD5 hash. A training school is its own nearest neighbour.
    """
    schools_df = (
        _read_schools_with_coordinates(spark, data_dir, "district_type")
        .dropna()
        .withColumn("trains", ~is_held_out())
    )
    train_df = schools_df.where("trains")
    neighbors_df = knn_join(
        schools_df,
        train_df,
        "school",
        COORDINATE_COLUMNS,
        max_neighbors,
        exclude_self=True,
        carry=["district_type"],
    )
    neighbors_with_self_df = bind_rows(
        neighbors_df.withColumn("neighbor_rank", expr("neighbor_rank + int(trains)")),
        train_df.selectExpr(
            "*", "1 as neighbor_rank", "district_type as neighbor_district_type"
        ),
    )
    k_values = range(1, max_neighbors + 1)
    votes_df = knn.knn_votes(
        neighbors_with_self_df,
        ["school", "district_type", "trains"],
        "neighbor_district_type",
        k_values,
    )
    misclassified = expr("double(prediction != district_type)")
    error_rates = {
        row[:2]: row.error
        for row in summarize(
            votes_df, ["n_neighbors", "trains"], error=avg(misclassified)
        ).collect()
    }
    trials = [
        Trial(
            k,
            None,
            error_rates.get((k, True), math.nan),
            error_rates.get((k, False), math.nan),
        )
        for k in k_values
    ]
    return trials_to_dataframe(
        spark, trials, "n_neighbors int, train_error double, test_error double"
    )


def knn_decision_surface(
    spark: SparkSession, data_dir: str, neighbors: int = 3, steps: int = 100
) -> DataFrame:
    """Predict district type with k-NN at each point of a regular grid over the schools' bounding box."""
    schools_df = _read_schools_with_coordinates(
        spark, data_dir, "district_type"
    ).dropna()
    bounds_df = schools_df.selectExpr(
        "min(map_x)", "max(map_x)", "min(map_y)", "max(map_y)"
    )
    x_min, x_max, y_min, y_max = bounds_df.collect()[0]
    grid_df = build_grid(
        spark, x_index=range(steps + 1), y_index=range(steps + 1)
    ).withColumns(
        {
            "spot": col("x_index") * (steps + 1) + col("y_index"),
            "map_x": x_min + (lit(x_max) - x_min) * col("x_index") / steps,
            "map_y": y_min + (lit(y_max) - y_min) * col("y_index") / steps,
        }
    )
    neighbors_df = knn_join(
        grid_df.dropna(),
        schools_df,
        "school",
        COORDINATE_COLUMNS,
        neighbors,
        carry=["district_type"],
        query_key="spot",
    )
    votes_df = knn.knn_votes(
        neighbors_df,
        ["spot", "x_index", "y_index", *COORDINATE_COLUMNS],
        "neighbor_district_type",
        [neighbors],
    )
    return votes_df.selectExpr(
        "x_index",
        "y_index",
        "map_x as grid_x",
        "map_y as grid_y",
        "prediction as predicted",
        "votes",
    )


def neighbor_components(
    spark: SparkSession, data_dir: str, neighbors: int = 4
) -> DataFrame:
    """Group the schools into the connected components of their nearest-neighbour graph."""
    edges_df = nearest_schools(spark, data_dir, neighbors).selectExpr(
        "school as src", "neighbor as dst"
    )
    # A table with only one school has no edges; the left join keeps that school as a singleton component.
    components_df = _read_schools_with_coordinates(spark, data_dir).join(
        connected_components(edges_df), col("school") == col("node"), "left"
    )
    return components_df.selectExpr(
        "school",
        "coalesce(component, school) as component",
        "coalesce(component_size, 1) as component_size",
    )


def density_clusters(
    spark: SparkSession, data_dir: str, radius: float = 1500.0, min_schools: int = 5
) -> DataFrame:
    """Cluster the schools with DBSCAN, labelling each as core, border or noise."""
    return density.dbscan(
        _read_schools_with_coordinates(spark, data_dir),
        "school",
        COORDINATE_COLUMNS,
        radius,
        min_schools,
    ).drop(*COORDINATE_COLUMNS)


def single_linkage_cuts(
    spark: SparkSession, data_dir: str, heights: Sequence[int] = (500, 1000, 2000, 4000)
) -> DataFrame:
    """Cluster the schools by location, cutting the single-linkage dendrogram at each given height."""
    clusters_df = density.single_linkage_cuts(
        _read_schools_with_coordinates(spark, data_dir),
        "school",
        COORDINATE_COLUMNS,
        heights,
    )
    return clusters_df.selectExpr("school", "int(height)", "cluster", "cluster_size")
