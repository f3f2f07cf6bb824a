"""Public leaderboard scores, updated incrementally as submission lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from statloom.evaluation.regression import mean_squared_error
from statloom.functions.numeric import is_finite
from statloom.operators.aggregates import summarize
from statloom.operators.joins import salted_lookup_join
from statloom.plans.schools.inputs import SCORE
from statloom.streaming import DEFAULT_SALTS, read_parquet_stream, start
from statloom.streaming.upserts import UpsertTable

LINE_SCHEMA = "submission_id bigint, assessment_id string, prediction double"


def _get_scores_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the scores table. ``n_scored`` only increases, so a submission's latest row has the highest count."""
    schema = "submission_id bigint, n_scored bigint, public_mse double"
    return UpsertTable(spark, f"{output_dir}/public_scores", schema, ("submission_id",))


def maintain_public_scores(
    spark: SparkSession,
    inbox: str,
    scores: DataFrame,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
    n_salts: int = DEFAULT_SALTS,
) -> StreamingQuery:
    """Score incoming submission lines against the public labels and upsert changed scores after each micro-batch.

    Duplicates must be dropped however late they arrive, so the deduplication state has no watermark. That state is
    keyed by the whole line, which avoids skew even if one submission dominates. If the labels are too large to
    broadcast, the salted join spreads each assessment's lines across up to ``n_salts`` tasks.
    """
    labels_df = scores.where((col("split") == "public") & is_finite(SCORE)).select(
        "assessment_id", SCORE
    )
    lines_df = read_parquet_stream(spark, inbox, LINE_SCHEMA, files_per_batch).where(
        is_finite("prediction")
    )
    # Adding zero normalizes -0.0 to 0.0; the state store would otherwise treat them as distinct keys.
    lines_df = lines_df.withColumn("prediction", col("prediction") + 0.0)
    labeled_df = salted_lookup_join(
        lines_df, labels_df, "assessment_id", lines_df.columns, n_salts
    ).dropDuplicates(lines_df.columns)
    running_scores_df = summarize(
        labeled_df,
        ["submission_id"],
        n_scored=count("*"),
        public_mse=mean_squared_error(SCORE),
    )
    return start(
        running_scores_df.writeStream.outputMode("update").foreachBatch(
            _get_scores_table(spark, output_dir).upsert
        ),
        output_dir,
        interval,
    )


def read_public_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read ``(submission_id, n_scored, public_mse)`` as of the last completed micro-batch."""
    return _get_scores_table(spark, output_dir).read()
