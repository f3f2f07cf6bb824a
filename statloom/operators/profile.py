"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    percentile_approx,
    sqrt,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from statloom.functions import quoted
from statloom.functions.numeric import finite_or_null
from statloom.operators.aggregates import summarize
from statloom.operators.columns import of_type, resolve_selectors
from statloom.operators.ordering import quantile_at, running_totals
from statloom.operators.reshape import pivot_longer
from statloom.session import checkpoint
from statloom.sources.tables import create_literal_table

QUARTILES = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p100": 1.0}


def profile(df: DataFrame) -> DataFrame:
    """Return exact summary statistics, one row per column.

    Includes missing and distinct counts, plus mean, standard deviation and quartiles for numeric columns and
    min/max length for text. Null, NaN and infinite values count as missing; non-numeric columns are treated as text.
    All statistics are derived from value counts computed in a single scan.
    """
    numeric_cols = set(resolve_selectors(df, of_type(NumericType)))
    stack_args = ", ".join(
        (
            f"{index}, double({quoted(name)}), string(null)"
            if name in numeric_cols
            else f"{index}, double(null), string({quoted(name)})"
        )
        for index, name in enumerate(df.columns)
    )
    long_df = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) as (position, number, text)"
    )
    counts_df = checkpoint(
        long_df.groupBy(
            "position", finite_or_null("number").alias("number"), "text"
        ).count()
    )

    count = col("count")
    number = col("number")
    n = F.max("count_total")
    has_value = number.isNotNull() | col("text").isNotNull()
    mean = F.sum(number * count) / F.sum(when(has_value, count))
    summary_df = summarize(
        counts_df,
        ["position"],
        n_missing=F.sum(when(~has_value, count)),
        n_distinct=count_if(has_value),
        mean=when(F.count(number) == 1, F.max(number)).otherwise(mean),
        min_length=F.min(length("text")),
        max_length=F.max(length("text")),
    )
    cumulative_df = running_totals(
        counts_df.where(number.isNotNull()).drop("text"),
        ["count"],
        ["number"],
        ["position"],
    )
    distribution_df = summarize(
        cumulative_df.join(
            broadcast(summary_df.select("position", "mean")), "position"
        ),
        ["position"],
        sd=sqrt(try_divide(F.sum(count * (number - col("mean")) ** 2), n - 1)),
        **{
            name: quantile_at("number", probability)
            for name, probability in QUARTILES.items()
        },
    )
    columns_df = create_literal_table(
        df.sparkSession,
        [
            (index, name, "numeric" if name in numeric_cols else "text")
            for index, name in enumerate(df.columns)
        ],
        "position int, column_name string, kind string",
    )
    return (
        columns_df.join(broadcast(summary_df), "position", "left")
        .join(broadcast(distribution_df), "position", "left")
        .fillna(0, ["n_missing", "n_distinct"])
        .select(
            "column_name",
            "kind",
            "n_missing",
            "n_distinct",
            "mean",
            "sd",
            *QUARTILES,
            "min_length",
            "max_length",
        )
    )


def approx_profile(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Profile numeric columns in one pass with fixed-size sketches, returning one row per group and ``measure``.

    The counts of finite, missing and zero values are exact. Distinct counts are typically within 0.5%, and
    quartiles have a relative rank error of at most ``rank_error``.
    """
    long_df = pivot_longer(
        df.select(*by, *(col(name).cast("double") for name in columns)),
        columns,
        "measure",
    )
    value = col("value")
    summary_df = summarize(
        long_df.withColumn("value", finite_or_null(value)),
        [*by, "measure"],
        n=F.count(value),
        n_missing=count_if(value.isNull()),
        n_zero=count_if(value == 0),
        n_distinct=hll_sketch_estimate(
            hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), 16)
        ),
        _quartiles=percentile_approx(value, [0.25, 0.5, 0.75], int(1 / rank_error)),
    )
    quartiles = {
        name: col("_quartiles")[index]
        for index, name in enumerate(("p25", "p50", "p75"))
    }
    return summary_df.withColumns(quartiles).drop("_quartiles")
