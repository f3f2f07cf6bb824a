"""Reports on the housing market: growth, relative values, ranks, turnover and geography."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_set,
    try_divide,
    var_samp,
    when,
)

from statloom.evaluation import clusters
from statloom.functions.conditions import null_if
from statloom.functions.numeric import finite_or_null, is_finite
from statloom.functions.text import trim_to_null
from statloom.operators.aggregates import with_group_aggregates, summarize
from statloom.operators.joins import expand_grid
from statloom.operators.ordering import (
    bin_for_position,
    descending,
    with_global_and_group_row_numbers,
    quantiles,
    rank,
    top_k,
)
from statloom.operators.profile import approx_profile
from statloom.operators.series import interpolate
from statloom.plans.housing.roll import YEARS, homes
from statloom.session import checkpoint
from statloom.sources.tables import read_table

MEASURES = ("bld_ar", "land_ar", "bld_val", "land_val", "assessed_val")
GROUPINGS = (
    "key_map",
    "map_facet",
    "market_area_1",
    "neighborhood_code",
    "neighborhood_grp",
)
NEIGHBORHOOD_YEAR = ("yr", "neighborhood_code")


def _deduplicate_yearly_values(df: DataFrame) -> DataFrame:
    """Deduplicate finite assessments by account and year, taking the maximum value and neighbourhood code."""
    max_exprs = {name: F.max(name) for name in ("neighborhood_code", "assessed_val")}
    return summarize(df.where(is_finite("assessed_val")), ["acct", "yr"], **max_exprs)


def hot_neighborhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's neighbourhoods by exact median year-over-year growth in assessed value."""
    prior_year_window = (
        Window.partitionBy("acct").orderBy(col("yr").cast("long")).rangeBetween(-1, -1)
    )
    values_df = _deduplicate_yearly_values(
        homes(spark, data_dir).where("assessed_val > 0")
    )
    growth_df = values_df.withColumn(
        "growth", col("assessed_val") / F.max("assessed_val").over(prior_year_window)
    )
    medians_df = checkpoint(
        quantiles(growth_df, "growth", {"median_growth": 0.5}, NEIGHBORHOOD_YEAR)
    )
    return rank(medians_df, "median_growth", ["yr"], largest_first=True)


def appraisal_approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each year's areas and values in one pass, with approximate quartiles and distinct counts."""
    return approx_profile(read_table(spark, data_dir, "real_acct"), MEASURES, ["yr"])


def neighborhood_relative_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each assessment with its neighbourhood-year mean, variance and maximum, and its ratio to the mean."""
    value = col("assessed_val")
    with_stats_df = with_group_aggregates(
        checkpoint(_deduplicate_yearly_values(homes(spark, data_dir))),
        NEIGHBORHOOD_YEAR,
        group_mean=avg(value),
        group_var=var_samp(value),
        group_max=F.max(value),
    )
    return with_stats_df.withColumn("ratio", try_divide(value, "group_mean"))


def neighborhood_top_values(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top ``places`` homes by assessed value for each neighbourhood and year, including ties."""
    top_df = top_k(
        checkpoint(_deduplicate_yearly_values(homes(spark, data_dir))),
        "assessed_val",
        places,
        NEIGHBORHOOD_YEAR,
    )
    return top_df.select(*NEIGHBORHOOD_YEAR, "acct", "assessed_val", "place")


def value_rank_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Assign global and per-year row numbers by descending assessed value, plus global equal-frequency bins."""
    values_df = summarize(
        homes(spark, data_dir),
        ["acct", "yr"],
        assessed_val=F.max(finite_or_null("assessed_val")),
    )
    order_by = [descending("assessed_val"), "acct", "yr"]
    numbered_df = with_global_and_group_row_numbers(
        values_df, order_by, ["yr"], "overall_position", "year_position", size="n"
    )
    bin_col = bin_for_position("overall_position", "n", bins).alias("bin")
    return numbered_df.select(
        *values_df.columns, "overall_position", "year_position", bin_col
    )


def assessment_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate zero or missing assessments between each home's nearest earlier and later known values."""
    homes_df = homes(spark, data_dir).withColumn(
        "assessed_val", null_if(finite_or_null("assessed_val"), 0)
    )
    values_df = summarize(homes_df, ["acct", "yr"], estimate=F.max("assessed_val"))
    return interpolate(
        values_df,
        values_df.where("estimate is null").drop("estimate"),
        "yr",
        "estimate",
        ["acct"],
    )


def account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts added to or dropped from the single-family appraisal roll between consecutive years."""
    account_years_df = summarize(
        homes(spark, data_dir).where(col("yr").isin(*YEARS)),
        ["acct"],
        years=collect_set("yr"),
    )
    in_current_year = array_contains("years", col("yr"))
    in_prior_year = array_contains("years", col("yr") - 1)
    changes_df = expand_grid(account_years_df, yr=YEARS[1:]).where(
        in_current_year != in_prior_year
    )
    return changes_df.select(
        "acct",
        "yr",
        when(in_current_year, "added").otherwise("dropped").alias("movement"),
    )


def adjusted_rand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index for each pair of geographic groupings, per year."""
    accounts_df = read_table(spark, data_dir, "real_acct")
    codes_df = accounts_df.select(
        "yr", *(trim_to_null(name).alias(name) for name in GROUPINGS)
    )
    pair_exprs = [
        f"'{a}', '{b}', {a}, {b}" for a, b in combinations(sorted(GROUPINGS), 2)
    ]
    pairs_df = codes_df.selectExpr(
        "yr",
        f"stack({len(pair_exprs)}, {', '.join(pair_exprs)}) as (column_a, column_b, a, b)",
    )
    return clusters.adjusted_rand(pairs_df, "a", "b", ["yr", "column_a", "column_b"])
