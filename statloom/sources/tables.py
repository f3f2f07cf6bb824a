"""Parquet tables, small literal tables and parameter grids."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr, get, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work.

    The shuffle is skipped if there is already at least one partition per core, as with any large table.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, such as a lookup table or model summary, from Python rows. NaN becomes null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), schema
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver for use in a model, raising ``ValueError`` if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"There are more than {limit} {description}, too many to hold in a model."
        )
    return rows


def build_grid(spark: SparkSession, **axes: Sequence[Any]) -> DataFrame:
    """Build the Cartesian product of the axes' values, decoding it from a range to avoid a cross join."""
    stride = math.prod(len(values) for values in axes.values())
    index_df = spark.range(stride)
    columns = []
    for name, values in axes.items():
        stride //= max(len(values), 1)
        value_index = expr(f"int(id div {stride} % {len(values)})")
        columns.append(get(lit(pa.array(values).to_pylist()), value_index).alias(name))
    return index_df.select(*columns)
