"""Scalar functions built from native Spark expressions, so they run entirely in the JVM."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum, or 0 for no columns. Pairwise addition keeps the expression tree shallow."""
    terms = list(columns)
    if len(terms) <= 1:
        return terms[0] if terms else lit(0.0)
    middle = (len(terms) + 1) // 2
    return total(terms[:middle]) + total(terms[middle:])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    terms = list(conditions)
    return reduce(operator.and_, terms) if terms else lit(True)
