"""Read and write CSV files with a header, plain or compressed."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from statloom.functions import quoted
from statloom.sources.stages import publish

MISSING = "NA"
# Matches Java numeric literals, such as 70F and 0x1p3, which a cast would otherwise accept.
JAVA_LITERAL = "(?i)[0-9.][df]|0x"

# Standard CSV, unlike Spark's defaults: quotes are escaped by doubling and whitespace is preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def normalize_column_names(names: Iterable[str]) -> list[str]:
    """Normalize names to lowercase letters, digits and underscores, adding a numeric suffix to duplicates."""
    normalized: list[str] = []
    for name in names:
        base_name = re.sub(r"\W+", "_", name.lower()).strip("_") or "column"
        candidate, suffix = base_name, 1
        while candidate in normalized:
            suffix += 1
            candidate = f"{base_name}_{suffix}"
        normalized.append(candidate)
    return normalized


def apply_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to ``schema``. Empty strings, ``NA`` and values that cannot be cast become null.

    Integers may be formatted as ``7.0``, as many tools write them in columns with missing values.
    """

    def build_cast_expr(field: StructField) -> str:
        name = quoted(field.name)
        dtype = field.dataType.simpleString()
        expr = f"try_cast(if({name} in ('', '{MISSING}'), null, {name}) as {dtype})"
        if isinstance(field.dataType, IntegralType):
            expr = f"coalesce({expr}, try_cast(regexp_replace({name}, '[.]0*$', '') as {dtype}))"
        elif isinstance(field.dataType, FractionalType):
            expr = f"if({name} rlike '{JAVA_LITERAL}', null, {expr})"
        return f"{expr} as {name}"

    return df.selectExpr(*map(build_cast_expr, schema))


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: str | None = None,
    types: Mapping[str, str] | None = None,
    sep: str = ",",
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files that share a header, normalizing the column names.

    ``schema`` declares the required columns, in any order. Without it, all columns are read and their types are
    inferred in an extra pass; ``types`` overrides the inferred types, e.g. for identifiers that look numeric.
    Disable ``multiline`` when no value contains a line break, so large uncompressed files can be split across tasks.
    """

    def create_reader():
        return spark.read.options(
            **DIALECT,
            sep=sep,
            multiLine=multiline,
            nullValue=MISSING,
            enforceSchema=False,
        )

    source_schema = create_reader().csv(paths, inferSchema=schema is None).schema
    names = normalize_column_names(source_schema.names)
    column_types = {
        name: field.dataType.simpleString() for name, field in zip(names, source_schema)
    } | dict(types or {})
    target_schema = StructType.fromDDL(
        schema
        or ", ".join(f"{quoted(name)} {dtype}" for name, dtype in column_types.items())
    )
    if missing_columns := [name for name in target_schema.names if name not in names]:
        raise ValueError(
            f"The CSV input {paths} lacks the needed columns {missing_columns}; its header is {source_schema.names}."
        )
    string_schema = StructType(
        [StructField(name, StringType()) for name in source_schema.names]
    )
    return apply_schema(
        create_reader().csv(paths, schema=string_schema).toDF(*names), target_schema
    )


def write_csv(
    df: DataFrame, path: str, by: Sequence[str] = (), resume: bool = False
) -> None:
    """Publish a directory of CSV part files, each with a header, optionally partitioned by the ``by`` columns."""
    writer = df.write.options(**DIALECT).partitionBy(*by)
    publish(df.sparkSession, path, writer.csv, resume)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read the output of :func:`write_csv`, failing if a header or value does not match the schema."""
    # With Spark's default nullValue, a quoted empty string would be read as null.
    strict_options = {"enforceSchema": False, "mode": "FAILFAST", "nullValue": "\0"}
    return spark.read.options(**DIALECT, **strict_options, multiLine=multiline).csv(
        path, schema
    )
