"""Batch model training and streaming inference for assessments."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from statloom.functions import total
from statloom.functions.numeric import finite_or_null
from statloom.models.linear import LinearModel, fit_least_squares
from statloom.operators.joins import salted_lookup_join
from statloom.plans.schools.inputs import (
    CORE_FEATURES,
    SCORE,
    TEST_SPLITS,
    read_scores_with_features,
)
from statloom.sources import files
from statloom.sources.stages import publish_json
from statloom.streaming import DEFAULT_SALTS, read_parquet_stream, start

# Labels are omitted from the stream's schema so that they are never read.
ASSESSMENT_SCHEMA = "assessment_id string, school string, split string"
PREDICTION_SCHEMA = "assessment_id string, prediction double, n_imputed int"


def train_score_model(spark: SparkSession, data_dir: str, model_path: str) -> None:
    """Regress scores on the core school features, and save the model with the features' training means."""
    fit = fit_least_squares(
        read_scores_with_features(spark, data_dir, CORE_FEATURES, ["train"]),
        SCORE,
        CORE_FEATURES,
    )
    model_params = {
        "intercept": float(fit.model.intercept),
        "slopes": dict(zip(CORE_FEATURES, fit.model.slopes.tolist())),
        "means": dict(zip(CORE_FEATURES, fit.moments.mean.tolist())),
    }
    publish_json(spark, model_path, model_params)


def score_assessments(
    spark: SparkSession,
    inbox: str,
    schools_df: DataFrame,
    model_path: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    n_salts: int = DEFAULT_SALTS,
) -> StreamingQuery:
    """Append a prediction for each incoming test assessment, imputing missing features with their training means.

    If the schools table is too large to broadcast, the salted join spreads each school's assessments across up to
    ``n_salts`` tasks.
    """
    model_params = files.read_json(spark, model_path)
    features = list(model_params["slopes"])
    model = LinearModel(
        features,
        model_params["intercept"],
        np.array(list(model_params["slopes"].values())),
    )
    stream_df = read_parquet_stream(spark, inbox, ASSESSMENT_SCHEMA, files_per_batch)
    assessments_df = stream_df.where(col("split").isin(*TEST_SPLITS))
    features_df = schools_df.select("school", *features)
    imputed_df = salted_lookup_join(
        assessments_df, features_df, "school", ["assessment_id"], n_salts, "left"
    ).select(
        "assessment_id",
        total(finite_or_null(name).isNull().cast("int") for name in features).alias(
            "n_imputed"
        ),
        *(
            coalesce(finite_or_null(name), lit(model_params["means"][name])).alias(name)
            for name in features
        ),
    )
    predictions_df = model.transform(imputed_df).select(
        "assessment_id", "prediction", "n_imputed"
    )
    return start(
        predictions_df.writeStream.format("parquet").option(
            "path", f"{output_dir}/predictions"
        ),
        output_dir,
        interval,
    )


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions from all completed micro-batches."""
    return spark.read.schema(PREDICTION_SCHEMA).parquet(f"{output_dir}/predictions")
