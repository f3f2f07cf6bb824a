"""Numeric functions that return null on missing or invalid input instead of failing or producing a wrong result."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from statloom.functions import ColumnOrName, as_column
from statloom.functions.text import trim

DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is finite, preserving nulls. Uses a range check to allow Parquet predicate pushdown."""
    return as_column(value).between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a decimal string, returning null if invalid. A plain cast would also accept ``70F`` and ``0x1p3``."""
    return when(
        as_column(text).rlike(DECIMAL_PATTERN), as_column(text).try_cast("double")
    )


def parse_int(text: ColumnOrName) -> Column:
    """Trim and parse a decimal string, truncating toward zero. Return null on invalid input or integer overflow."""
    return parse_double(trim(text)).try_cast("int")


def truncate(value: ColumnOrName) -> Column:
    """Truncate toward zero, preserving the data type."""
    value = as_column(value)
    return when(is_finite(value), value - value % 1).otherwise(value)


def zap_small(value: ColumnOrName, tolerance: float = 1e-7) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with zero."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(as_column(value))


def clamp(value: ColumnOrName, low: float | Column, high: float | Column) -> Column:
    """Clamp the value to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def positive_part(value: ColumnOrName) -> Column:
    """Return max(value, 0), preserving nulls."""
    value = as_column(value)
    return when(value < 0, 0.0).otherwise(value)


def soft_threshold(value: ColumnOrName, threshold: float | Column) -> Column:
    """Apply lasso soft thresholding: shrink the value toward zero by ``threshold``, stopping at zero."""
    return as_column(value) - clamp(value, -threshold, threshold)


def ridge_shrink(value: ColumnOrName, penalty: float | Column) -> Column:
    """Apply ridge shrinkage: value / (1 + penalty)."""
    return as_column(value) / (1 + penalty)
