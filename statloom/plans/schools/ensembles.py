"""Score prediction with regression trees, random forests, boosting and bagging."""

from __future__ import annotations

import numpy as np
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sqrt

from statloom.evaluation.regression import mean_squared_error
from statloom.evaluation.tuning import Trial, trials_to_dataframe
from statloom.features.design import fit_design
from statloom.functions.numeric import is_finite
from statloom.models.ensembles import fit_bagged_least_squares
from statloom.models.forests import fit_mllib
from statloom.models.linear import fit_least_squares
from statloom.models.trees import fit_boosted, fit_tree
from statloom.operators.aggregates import summarize
from statloom.plans import DEFAULT_SEED, report_findings
from statloom.plans.schools.inputs import (
    CORE_FEATURES,
    EXAM_CATEGORIES,
    SCORE,
    read_schools,
    scores,
    read_scores_with_features,
    read_train_test,
)
from statloom.session import checkpoint


def regression_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, depth: int = 4
) -> DataFrame:
    """Fit a regression tree allowing missing feature values, report its rules and assign each assessment to a leaf."""
    features_df = read_schools(spark, data_dir).select("school", *CORE_FEATURES)
    scores_df = checkpoint(
        scores(spark, data_dir)
        .join(features_df, "school", "left")
        .drop("school", "n_students")
    )
    train_df = scores_df.where((col("split") == "train") & is_finite(SCORE))
    tree = fit_tree(train_df, SCORE, CORE_FEATURES, EXAM_CATEGORIES, depth)
    report_findings(
        spark,
        output_dir,
        "tree_rules",
        [dict(zip(("leaf", "rule", "prediction"), leaf)) for leaf in tree.rules()],
    )
    return tree.transform(scores_df).select("assessment_id", "leaf", "prediction")


def boosting_curve(
    spark: SparkSession,
    data_dir: str,
    trees: int = 50,
    rate: float = 0.1,
    depth: int = 3,
) -> DataFrame:
    """Fit gradient-boosted trees and flag the number of trees with the lowest MSE on the public split."""
    joined_df = read_scores_with_features(
        spark, data_dir, CORE_FEATURES, ["train", "public"]
    )
    scores_df = checkpoint(joined_df.select("split", SCORE, *CORE_FEATURES))
    model = fit_boosted(
        scores_df.where("split = 'train'"),
        SCORE,
        CORE_FEATURES,
        trees=trees,
        rate=rate,
        depth=depth,
    )
    error_curves = model.error_curves(scores_df, SCORE, "split")
    mse_pairs = zip(
        *(
            error_curves.get(split, np.full(trees + 1, np.nan))
            for split in ("train", "public")
        )
    )
    trials = [
        Trial(n_trees, None, *mse_pair) for n_trees, mse_pair in enumerate(mse_pairs)
    ]
    return trials_to_dataframe(
        spark, trials, "n_trees int, train_mse double, validation_mse double"
    )


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a linear model, a random forest and boosted trees, and compare their predictions on the private split."""
    train_test_dfs = read_train_test(
        spark, data_dir, CORE_FEATURES, ["train", "public"], ["private"]
    )
    columns = ["assessment_id", SCORE, *CORE_FEATURES, *EXAM_CATEGORIES]
    train_df, test_df = (
        checkpoint(df.select(*columns).dropna()) for df in train_test_dfs
    )
    encoded_cols = list(
        fit_design(train_df, CORE_FEATURES, EXAM_CATEGORIES).columns.values()
    )
    forest = RandomForestRegressor(
        numTrees=30,
        maxDepth=10,
        minInstancesPerNode=5,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    models = {
        "linear": fit_least_squares(train_df, SCORE, encoded_cols),
        "forest": fit_mllib(train_df, SCORE, encoded_cols, forest, "assessment_id"),
        "boosted": fit_boosted(
            train_df,
            SCORE,
            CORE_FEATURES,
            EXAM_CATEGORIES,
            trees=60,
            rate=0.15,
            depth=4,
        ),
    }
    for name, model in models.items():
        test_df = model.transform(test_df).withColumnRenamed("prediction", name)
    predictions_df = checkpoint(
        test_df.select("assessment_id", col(SCORE).alias("actual"), *models)
    )
    rmse_df = summarize(
        predictions_df,
        **{name: sqrt(mean_squared_error("actual", name)) for name in models},
    )
    report_findings(spark, output_dir, "test_rmse", rmse_df.collect()[0].asDict())
    return predictions_df


def bias_variance_resampled(
    spark: SparkSession, data_dir: str, resamples: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Decompose each public-split row's error into squared bias and variance by bootstrapping a linear model."""
    train_df, holdout_df = read_train_test(
        spark, data_dir, CORE_FEATURES, test=["public"]
    )
    ensemble = fit_bagged_least_squares(
        train_df, SCORE, CORE_FEATURES, "assessment_id", resamples, seed
    )
    bias_variance_df = ensemble.bias_variance(holdout_df, SCORE)
    return bias_variance_df.selectExpr(
        "assessment_id",
        f"{SCORE} as actual",
        "prediction as mean_prediction",
        "bias_sq",
        "variance",
        "mse",
    )


def bagging_out_of_bag(
    spark: SparkSession, data_dir: str, models: int = 50, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit bagged linear models, each on three of the four features, and compute out-of-bag predictions and loss."""
    train_df = read_scores_with_features(spark, data_dir, CORE_FEATURES, ["train"])
    ensemble = fit_bagged_least_squares(
        train_df, SCORE, CORE_FEATURES, "assessment_id", models, seed, subset_size=3
    )
    return ensemble.out_of_bag(ensemble.transform(train_df), SCORE).selectExpr(
        "assessment_id",
        f"{SCORE} as actual",
        "prediction as bagged",
        "n_out",
        "oob_prediction",
        "oob_loss",
    )
