"""Operators for selecting, renaming, deriving and casting columns, and for handling missing values."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, lit, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StructField

from statloom.functions import all_of, quoted
from statloom.functions.numeric import is_finite, parse_int
from statloom.functions.text import trim

Selector = str | Callable[[StructField], bool]


def contains(substring: str) -> Selector:
    """Select columns whose name contains ``substring``."""
    return lambda field: substring in field.name


def starts_with(prefix: str) -> Selector:
    """Select columns whose name starts with ``prefix``."""
    return lambda field: field.name.startswith(prefix)


def ends_with(suffix: str) -> Selector:
    """Select columns whose name ends with ``suffix``."""
    return lambda field: field.name.endswith(suffix)


def of_type(*types: type[DataType]) -> Selector:
    """Select columns of the given data types, such as ``NumericType``."""
    return lambda field: isinstance(field.dataType, types)


def resolve_selectors(df: DataFrame, *selectors: Selector) -> list[str]:
    """Resolve selectors to a deduplicated list of column names, in selector order."""
    names = []
    for selector in selectors:
        names += (
            [df.schema[selector].name]
            if isinstance(selector, str)
            else [f.name for f in df.schema if selector(f)]
        )
    return list(dict.fromkeys(names))


def select(df: DataFrame, *selectors: Selector) -> DataFrame:
    """Keep only the selected columns."""
    return df.select(*map(quoted, resolve_selectors(df, *selectors)))


def drop(df: DataFrame, *selectors: Selector) -> DataFrame:
    """Drop the selected columns. Unlike ``DataFrame.drop``, an unknown column name raises an error."""
    return df.drop(*resolve_selectors(df, *selectors))


def rename(df: DataFrame, mapping: Mapping[Selector, str]) -> DataFrame:
    """Rename the selected columns. ``{name}`` in a new name is a placeholder for the original name."""
    renames = {
        old: pattern.format(name=old)
        for selector, pattern in mapping.items()
        for old in resolve_selectors(df, selector)
    }
    names = [renames.get(name, name) for name in df.columns]
    if duplicates := [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]:
        raise ValueError(
            f"Spark ignores case in names, so these would be ambiguous: {duplicates}."
        )
    return df.toDF(*names)


def derive_columns(df: DataFrame, **columns: Any) -> DataFrame:
    """Add computed or literal columns in order, so that later ones can reference earlier ones."""
    for name, value in columns.items():
        df = df.withColumn(name, lit(value))
    return df


def append_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    return df.withColumn("_fields", struct).select("*", "_fields.*").drop("_fields")


def across(
    df: DataFrame,
    selector: Selector,
    function: Callable[[Column], Column],
    name: str = "{name}",
) -> DataFrame:
    """Apply a function to each selected column, in place or under a templated name."""
    return df.withColumns(
        {
            name.format(name=old): function(col(quoted(old)))
            for old in resolve_selectors(df, selector)
        }
    )


def filter_rows(df: DataFrame, *conditions: Column) -> DataFrame:
    """Keep the rows for which every condition is true."""
    return df.where(all_of(conditions))


def keep_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the rows in which none of the given columns is null, NaN or infinite."""
    return filter_rows(df, *map(is_finite, columns))


def _nan_as_null(df: DataFrame, name: str) -> Column:
    column = col(quoted(name))
    return (
        when(~isnan(column), column)
        if isinstance(df.schema[name].dataType, DoubleType | FloatType)
        else column
    )


def drop_nulls(df: DataFrame, *selectors: Selector) -> DataFrame:
    """Drop rows with a null or NaN in any selected column. Checks all columns by default."""
    names = resolve_selectors(df, *selectors) if selectors else df.columns
    return filter_rows(df, *(_nan_as_null(df, name).isNotNull() for name in names))


def fill_nulls(df: DataFrame, fill_values: Mapping[str, Any]) -> DataFrame:
    """Replace null and NaN in each named column with a literal or another column."""
    return df.withColumns(
        {
            name: coalesce(_nan_as_null(df, name), lit(value))
            for name, value in fill_values.items()
        }
    )


def cast(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns leniently: surrounding whitespace is ignored, "3.7" casts to int 3 and invalid values become null."""
    source_types = dict(df.dtypes)

    def cast_column(name: str, target_type: str) -> Column:
        column = col(quoted(name))
        if source_types[name] != "string" or target_type == "string":
            return column.try_cast(target_type)
        return (
            parse_int(column)
            if target_type == "int"
            else trim(column).try_cast(target_type)
        )

    return df.withColumns(
        {name: cast_column(name, target_type) for name, target_type in types.items()}
    )
