"""Pivot and unpivot operators. Every pivot uses a single aggregation rather than a chain of joins."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from statloom.functions import quoted
from statloom.functions.numeric import finite_or_null
from statloom.operators.aggregates import summarize
from statloom.operators.columns import Selector, resolve_selectors
from statloom.sources.tables import collect_bounded

Aggregate = Callable[[Column], Column]


def _pivot_cell(
    condition: Column, value: Column, aggregate: Aggregate, fill: Any = None
) -> Column:
    return when(bool_or(condition), aggregate(when(condition, value))).otherwise(fill)


def pivot_wider(
    df: DataFrame,
    keys: Sequence[str],
    names_from: str,
    values_from: str,
    aggregate: Aggregate = F.sum,
    fill: Any = None,
    levels: Sequence[Any] | None = None,
    max_columns: int = 10_000,
) -> DataFrame:
    """Pivot to one row per key and one column per level. ``fill`` applies to cells with no rows, not to null values.

    If ``levels`` is omitted, they are inferred from the data; finding more than ``max_columns`` raises an error.
    """
    if levels is None:
        level_rows = collect_bounded(
            df.select(names_from).distinct(), max_columns, f"levels of {names_from}"
        )
        levels = sorted(
            (row[0] for row in level_rows), key=lambda level: (level is None, level)
        )
    name = col(names_from)
    value = col(values_from)
    agg_exprs = (
        _pivot_cell(name.eqNullSafe(level), value, aggregate, fill).alias(
            "null" if level is None else str(level)
        )
        for level in levels
    )
    return df.groupBy(*keys).agg(*agg_exprs) if levels else df.select(*keys).distinct()


def pivot_longer(
    df: DataFrame,
    columns: Sequence[Selector],
    names_to: str = "name",
    values_to: str = "value",
) -> DataFrame:
    """Unpivot the selected columns into rows, keeping nulls and using the other columns as identifiers."""
    value_cols = resolve_selectors(df, *columns)
    id_cols = [quoted(name) for name in df.columns if name not in value_cols]
    return df.unpivot(
        id_cols, [quoted(name) for name in value_cols], names_to, values_to
    )


def history_panel(
    df: DataFrame,
    key: str,
    period_col: str,
    periods: Sequence[Any],
    measures: Sequence[str],
    latest: Sequence[str] = (),
    aggregate: Aggregate = F.max,
) -> DataFrame:
    """Pivot to one row per entity with a ``<measure>_<period>`` column for every measure and period.

    The ``latest`` columns come from the last period only. ``aggregate`` merges duplicate entity-period rows.
    """
    in_period = {period: col(period_col) == period for period in periods}
    sources = {
        f"{name}_{period}": (period, name) for period in periods for name in measures
    }
    sources |= {name: (periods[-1], name) for name in latest}
    agg_exprs = {
        alias: aggregate(when(in_period[period], col(name)))
        for alias, (period, name) in sources.items()
    }
    return summarize(df.where(col(period_col).isin(*periods)), [key], **agg_exprs)


class PivotSpec(NamedTuple):
    """Long-format rows and the aggregate expressions that pivot them. The aggregates must ignore all-null rows."""

    rows: DataFrame
    cells: dict[str, Column]

    def by(self, keys: Sequence[str]) -> DataFrame:
        """Return the pivoted DataFrame, grouped by ``keys``."""
        return summarize(self.rows, keys, **self.cells)


def combine_pivots(specs: Sequence[PivotSpec], keys: Sequence[str]) -> DataFrame:
    """Compute the full outer join of several pivots in one shuffle. Their inputs may share only the key columns."""
    tagged_dfs = (
        spec.rows.withColumn("_part", lit(index)) for index, spec in enumerate(specs)
    )
    agg_exprs = {
        name: when(bool_or(col("_part") == index), expr)
        for index, spec in enumerate(specs)
        for name, expr in spec.cells.items()
    }
    return summarize(
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs),
        keys,
        **agg_exprs,
    )


def category_sum_pivot(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    value: str,
    groups: Mapping[str, Sequence[str]],
) -> PivotSpec:
    """Build a pivot that sums detail rows into named groups of categories.

    A group with no rows sums to 0. A group with rows but no finite values is null, since its amount is unknown.
    """
    sums = {
        name: _pivot_cell(col(category).isin(*members), col(value), F.sum, 0.0)
        for name, members in groups.items()
    }
    return PivotSpec(
        df.select(*keys, category, finite_or_null(value).alias(value)), sums
    )


def attribute_pivot(
    df: DataFrame,
    keys: Sequence[str],
    attribute: str,
    columns: Mapping[str, tuple[str, Column, Aggregate]],
) -> PivotSpec:
    """Build a pivot from entity-attribute-value rows to one row per entity that has any requested attribute.

    ``columns`` maps each output column to its attribute, a value expression and the aggregate that merges
    multiple matching rows. The output is null for entities without that attribute.
    """
    attribute_col = col(attribute)
    filtered_df = df.where(
        attribute_col.isin(*sorted({source for source, _, _ in columns.values()}))
    )
    values_df = filtered_df.select(
        *keys,
        attribute_col,
        *(value.alias(name) for name, (_, value, _) in columns.items()),
    )
    agg_exprs = {
        name: _pivot_cell(attribute_col == source, col(name), aggregate)
        for name, (source, _, aggregate) in columns.items()
    }
    return PivotSpec(values_df, agg_exprs)
