"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job processes all available data and stops, or runs indefinitely if given a trigger interval. When restarted with
the same output directory, it resumes from its checkpoint with exactly-once semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Number of salt buckets per join key, used to spread incoming rows across tasks when joining a large lookup table.
DEFAULT_SALTS = 8


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )
    return (
        spark.readStream.schema(schema).options(**rate_limit_options).parquet(input_dir)
    )


def start(
    writer: DataStreamWriter, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint location under ``output_dir``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
