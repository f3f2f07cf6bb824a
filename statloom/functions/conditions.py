"""Conditional expressions that follow SQL three-valued logic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from statloom.functions import ColumnOrName, as_column


def if_else(condition: Column, true_value: Any, false_value: Any) -> Column:
    """Choose between two values. A null condition returns null instead of falling through to ``false_value``."""
    return when(condition, true_value).when(~condition, false_value)


def case_when(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first rule whose condition is true, or ``default`` if none match."""
    expr = None
    for condition, value in rules:
        expr = when(condition, value) if expr is None else expr.when(condition, value)
    return lit(default) if expr is None else expr.otherwise(default)


def recode(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up the value in ``mapping`` using null-safe equality, so None is a valid key."""
    value = as_column(value)
    return case_when(
        ((value.eqNullSafe(old), new) for old, new in mapping.items()), default
    )


def recode_by_substring(
    text: ColumnOrName, mapping: Mapping[str, Any], default: Any = None
) -> Column:
    """Return the value for the first key in ``mapping`` that is a substring of the text."""
    text = as_column(text)
    return case_when(
        ((text.contains(substring), new) for substring, new in mapping.items()), default
    )


def null_if(value: ColumnOrName, *sentinels: Any) -> Column:
    """Replace missing-value sentinels with null."""
    value = as_column(value)
    return when(~value.isin(*sentinels), value)
