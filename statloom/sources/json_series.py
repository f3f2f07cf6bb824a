"""Parse and flatten JSON documents that store series as parallel arrays."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    concat,
    from_json,
    get_json_object,
    inline_outer,
    lit,
    when,
    xxhash64,
)

from statloom.functions import ColumnOrName, as_column


def parse_records(body: ColumnOrName, record_schema: str) -> Column:
    """Parse a string containing a JSON array of records, returning null for any other input.

    ``from_json`` alone would also accept a single object, such as an error message, and ignore trailing content. To
    check that the input is exactly one JSON value, it is wrapped in an array with a trailing sentinel, which must
    parse as the second element.
    """
    sentinel = xxhash64(body).cast("string")
    wrapped = concat(lit("["), as_column(body), lit(","), sentinel, lit("]"))
    is_array = as_column(body).rlike(r"\A\s*\[") & (
        get_json_object(wrapped, "$[1]") == sentinel
    )
    return when(
        is_array,
        from_json(
            body, f"array<struct<{record_schema}>>", {"allowSingleQuotes": "false"}
        ),
    )


def flatten_series(
    df: DataFrame,
    arrays: Mapping[str, ColumnOrName],
    scalars: Mapping[str, ColumnOrName],
    outer: bool = False,
) -> DataFrame:
    """Explode the parallel ``arrays`` to one row per index, repeating ``scalars`` and null-padding shorter arrays.

    With ``outer``, a record with no array elements still produces one row.
    """
    inline = inline_outer if outer else F.inline
    zipped = arrays_zip(
        *(as_column(array).alias(name) for name, array in arrays.items())
    )
    scalar_columns = [as_column(value).alias(name) for name, value in scalars.items()]
    return df.select(*scalar_columns, zipped.alias("_elements")).select(
        *scalars, inline("_elements")
    )


def read_json_series(
    spark: SparkSession,
    paths: str | list[str],
    record_schema: str,
    arrays: Mapping[str, ColumnOrName],
    scalars: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Read JSON files that each contain a record or an array of records, and flatten their series."""
    return flatten_series(
        spark.read.json(paths, record_schema, multiLine=True), arrays, scalars
    )
