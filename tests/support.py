"""Test helpers for querying tables with DuckDB, building DataFrames and comparing results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from statloom.sources.tables import create_literal_table


class Dataset:
    """A directory of Parquet tables that jobs read with Spark and tests query with DuckDB."""

    def __init__(self, spark, tables_dir: Path):
        self.spark = spark
        self.path = str(tables_dir)
        self.duck = duckdb.connect()
        for table in tables_dir.glob("*.parquet"):
            files = f"{table}/*.parquet" if table.is_dir() else table
            self.duck.sql(f"create view {table.stem} as from read_parquet('{files}')")

    def query(self, sql: str) -> pd.DataFrame:
        return self.duck.sql(sql).to_arrow_table().to_pandas()

    def run(self, job, **options) -> pd.DataFrame:
        return collect_as_pandas(job(self.spark, self.path, **options))

    def check(self, result: DataFrame, sql: str) -> None:
        """Assert that the result has the same column names, types and rows as the DuckDB query."""
        actual = result.toArrow()
        expected = self.duck.sql(sql).to_arrow_table()
        assert [(f.name, f.type) for f in actual.schema] == [
            (f.name, f.type) for f in expected.schema
        ]
        assert_same_rows(actual, expected)


def collect_as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def make_dataframe(spark, partitions: int = 3, **columns) -> DataFrame:
    """Create a repartitioned DataFrame from column values; 2-D inputs become array columns."""
    arrays = {
        name: list(values) if np.ndim(values) == 2 else values
        for name, values in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(partitions)


def table(spark, schema: str, *rows) -> DataFrame:
    """Create a DataFrame from the given rows, preserving NaN values."""
    fields = create_literal_table(spark, [], schema).toArrow().schema
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(fields.names, row)) for row in rows], fields),
        schema,
    )


def _as_rows(rows) -> list[tuple]:
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return (
        list(zip(*(column.to_pylist() for column in rows.columns)))
        if isinstance(rows, pa.Table)
        else list(rows)
    )


def _sort_key(row: tuple) -> tuple:
    exact = [
        repr(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return exact, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=2e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance. Null and NaN are distinct."""
    actual, expected = (
        sorted(_as_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_close(actual, expected, rtol: float = 1e-7, atol: float = 1e-9) -> None:
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), rtol=rtol, atol=atol
    )
