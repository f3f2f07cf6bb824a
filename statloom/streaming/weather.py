"""Maintain the latest hourly temperatures from a stream of overlapping and revised weather responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from statloom.plans.weather.readings import (
    READING_KEY,
    RESPONSE_SCHEMA,
    flatten_readings,
    parse_responses,
)
from statloom.sources.stages import publish
from statloom.streaming import read_parquet_stream, start
from statloom.streaming.upserts import UpsertTable

# Column order matters: the columns after the key are compared in order to select which revision of a reading to keep.
STORED_SCHEMA = """
    latitude double, longitude double, reading_time timestamp_ntz,
    fetched_at timestamp_ntz, response_id bigint, temperature double
"""


def _get_readings_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    return UpsertTable(spark, f"{output_dir}/readings", STORED_SCHEMA, READING_KEY)


def maintain_readings(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each batch of responses into the readings table and quarantine malformed ones under ``unreadable``.

    There is no watermark or streaming state: late responses are merged normally, and newer ones take precedence.
    """
    table = _get_readings_table(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_responses(batch_df).persist()
        try:
            table.upsert(flatten_readings(parsed_df), batch_id)
            malformed_df = parsed_df.where("locations is null").select(
                "response_id", "fetched_at", "body"
            )
            publish(
                spark,
                f"{output_dir}/unreadable/batch={batch_id}",
                malformed_df.write.parquet,
                resume=True,
            )
        finally:
            parsed_df.unpersist()

    responses_df = read_parquet_stream(spark, inbox, RESPONSE_SCHEMA, files_per_batch)
    return start(
        responses_df.writeStream.foreachBatch(process_batch), output_dir, interval
    )


def read_current_readings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest temperature for each location and time, with its source response ID and fetch time."""
    return (
        _get_readings_table(spark, output_dir)
        .read()
        .select(*READING_KEY, "temperature", "response_id", "fetched_at")
    )


def read_quarantined_responses(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the quarantined responses, deduplicated by ``response_id``."""
    quarantined_df = spark.read.schema(RESPONSE_SCHEMA).parquet(
        f"{output_dir}/unreadable"
    )
    return quarantined_df.drop("batch").dropDuplicates(["response_id"])
