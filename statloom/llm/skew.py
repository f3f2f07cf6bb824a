"""Salted joins for attaching group aggregates to their rows when the grouping key is heavily skewed.

Each row is assigned one of 64 salts. A group's summary records which salts occur and is replicated only for those, so a
typical group adds no overhead and a hot key is spread over 64 tasks, which adaptive query execution may split further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, getbit, lit, pmod

from statloom.operators.aggregates import summarize

SALTS = 64


class SaltedGroups:
    """Rows grouped by the non-null key columns ``by`` and salted with a hash of ``salt_cols``."""

    def __init__(self, rows: DataFrame, by: Sequence[str], salt_cols: Sequence[str]):
        self._by = list(by)
        self._rows = rows.withColumn("_salt", pmod(F.hash(*salt_cols), lit(SALTS)))

    def summary(self, **aggregates: Column) -> DataFrame:
        """Return one row per group, using partial aggregation before the shuffle.

        Callers may filter the result or add columns, but must keep ``_salts``.
        """
        return summarize(
            self._rows,
            self._by,
            _salts=expr("bit_or(shiftleft(1L, _salt))"),
            **aggregates,
        )

    def join(self, summary: DataFrame) -> DataFrame:
        """Inner join the rows to ``summary`` on the group keys and salt."""
        salted = summary.withColumn("_salt", explode(lit(list(range(SALTS)))))
        replicated = salted.where(getbit("_salts", "_salt") == 1).drop("_salts")
        return self._rows.join(replicated, [*self._by, "_salt"]).drop("_salt")
