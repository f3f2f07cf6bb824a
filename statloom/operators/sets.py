"""Union, set difference and column-wise concatenation of DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from statloom.operators.joins import anti_join, left_join


def bind_rows(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def except_rows(left: DataFrame, right: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Anti-join ``left`` against ``right``, or return their distinct set difference if no join keys are given."""
    return (
        anti_join(left, right, on) if on else left.subtract(right.select(*left.columns))
    )


def bind_cols(dfs: Sequence[DataFrame], join_keys: Sequence[str]) -> DataFrame:
    """Left-join the remaining DataFrames onto the first. Rows are unordered, so they are aligned by ``join_keys``."""
    return reduce(lambda left, right: left_join(left, right, join_keys), dfs)
