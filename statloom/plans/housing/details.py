"""Building details: areas, rooms, age and structure per home and year.

Sources are aggregated to one row per account and year before any join, so an account with millions of
detail rows does not cause join skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from statloom.functions.conditions import recode_by_substring
from statloom.functions.numeric import parse_int
from statloom.functions.text import pseudonymize, trim
from statloom.operators.aggregates import concat_known_levels
from statloom.operators.reshape import (
    PivotSpec,
    attribute_pivot,
    category_sum_pivot,
    combine_pivots,
)
from statloom.plans.housing.roll import DEMO_SALT, YEARS, select_cohort, homes
from statloom.session import bounded_tasks, checkpoint, new_run_dir
from statloom.sources.delimited import write_csv
from statloom.sources.stages import claim_output_dir, materialize
from statloom.sources.tables import read_table

ACCOUNT_YEAR = ("acct", "yr")

# Source area categories summed into each output column.
AREA_GROUPS = {
    "floor_area_primary": ["BASE AREA PRI"],
    "floor_area_upper": ["BASE AREA UPR"],
    "floor_area_lower": [
        "BASE AREA LWR",
        "BASEMENT",
        "PART BASEMENT",
        "UNFIN BASEMENT LWR",
    ],
    "garage_area": [
        "MAS/BRK GARAGE PRI",
        "MAS/BRK GARAGE LWR",
        "FRAME GARAGE PRI",
        "FRAME GARAGE LWR",
        "CARPORT PRI",
    ],
    "porch_area": [
        "OPEN FRAME PORCH PRI",
        "OPEN FRAME PORCH UPR",
        "OPEN FRAME PORCH LWR",
        "OPEN MAS PORCH PRI",
        "OPEN MAS PORCH UPR",
        "ENCL FRAME PORCH PRI",
        "ENCL MAS PORCH PRI",
    ],
    "deck_area": ["WOOD DECK PRI", "WOOD DECK UPR", "WOOD DECK LWR"],
    "mobile_home_area": [
        "MOBILE HOME 8-11 Width",
        "MOBILE HOME 12-14 Width",
        "MOBILE HOME 15-19 Width",
        "MOBILE HOME 20-29 Width",
        "MOBILE HOME > 30 Width",
    ],
}

# Source fixture names for each output column; the double spaces match the source data.
FIXTURE_GROUPS = {
    "floors": ["Story Height Index"],
    "half_bath": ["Room:  Half Bath"],
    "full_bath": ["Room:  Full Bath"],
    "total_rooms": ["Room:  Total"],
    "bedrooms": ["Room:  Bedroom"],
    "fireplaces": [
        "Fireplace: Metal Prefab",
        "Fireplace: Masonry Firebrick",
        "Fireplace: Direct Vent",
    ],
    "elevator": ["Elevator Stops", "Elev:  Elect / Pass"],
}

# Map substrings of the source description to output foundation and wall labels; the first matching entry is used.
FOUNDATIONS = {
    "Crawl": "Crawl Space",
    "Basement": "Basement",
    "Piers": "Pier and Beam",
    "Slab": "Slab",
}
WALLS = {
    "Frame": "Concrete Block",
    "Veneer": "Brick Veneer",
    "Masonry": "Brick Masonry",
    "Stucco": "Stucco",
    "Stone": "Stone",
    "Vinyl": "Vinyl",
}
OTHER_WALL = "Other"

# Source HVAC categories that provide cooling and heating, respectively.
COOLING = ("Central Heat/AC", "A/C Only")
HEATING = ("Central Heat/AC", "Central Heat")


def _read_detail_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table).withColumn("acct", trim("acct"))


def _area_pivot(spark: SparkSession, data_dir: str) -> PivotSpec:
    return category_sum_pivot(
        _read_detail_table(spark, data_dir, "exterior"),
        ACCOUNT_YEAR,
        "sar_dscr",
        "area",
        AREA_GROUPS,
    )


def _room_pivot(spark: SparkSession, data_dir: str) -> PivotSpec:
    df, count_aggs = category_sum_pivot(
        _read_detail_table(spark, data_dir, "fixtures"),
        ACCOUNT_YEAR,
        "type_dscr",
        "units",
        FIXTURE_GROUPS,
    )
    return PivotSpec(df, count_aggs | {"elevator": count_aggs["elevator"] > 0})


def _construction_pivot(spark: SparkSession, data_dir: str) -> PivotSpec:
    cleaned_cols = {
        "quality": trim("qa_cd"),
        "quality_description": col("dscr"),
        "year_built": col("date_erected"),
        "year_remodeled": parse_int("yr_remodel"),
    }
    main_building = (
        _read_detail_table(spark, data_dir, "building_res")
        .where("bld_num = 1")
        .withColumns(cleaned_cols)
    )
    return PivotSpec(
        main_building.select(*ACCOUNT_YEAR, *cleaned_cols),
        {name: F.max(name) for name in cleaned_cols},
    )


def _structure_pivot(spark: SparkSession, data_dir: str) -> PivotSpec:
    description = col("category_dscr")

    def build_hvac_spec(systems: Sequence[str]) -> tuple:
        return (
            "HAC",
            when(description.isin(*systems), col("code")),
            lambda codes: zeroifnull(F.sum(codes)) > 0,
        )

    def concat_foundations(labels: Column) -> Column:
        return concat_known_levels(labels, FOUNDATIONS.values(), " and ")

    def concat_distinct_walls(labels: Column) -> Column:
        return concat_known_levels(
            labels, [*WALLS.values(), OTHER_WALL], " and ", distinct=True
        )

    column_specs = {
        "building_condition": ("CDU", description, F.max),
        "foundation_type": (
            "FND",
            recode_by_substring(description, FOUNDATIONS),
            concat_foundations,
        ),
        "grade": ("GRD", description, F.max),
        "has_cooling": build_hvac_spec(COOLING),
        "has_heat": build_hvac_spec(HEATING),
        "physical_condition": ("PCR", description, F.max),
        "exterior_walls": (
            "XWR",
            recode_by_substring(description, WALLS, OTHER_WALL),
            concat_distinct_walls,
        ),
    }
    main_building = _read_detail_table(spark, data_dir, "structural_elem1").where(
        "bld_num = 1"
    )
    return attribute_pivot(
        main_building.withColumn("type", trim("type")),
        ACCOUNT_YEAR,
        "type",
        column_specs,
    )


SOURCES = {
    "exterior": _area_pivot,
    "fixtures": _room_pivot,
    "building_res": _construction_pivot,
    "structural_elem1": _structure_pivot,
}


def detail_partitioning(
    spark: SparkSession, data_dir: str, sources: Sequence[str] = tuple(SOURCES)
) -> AbstractContextManager[None]:
    """Return a context manager that bounds task size based on the appraisal roll and the given source tables."""
    return bounded_tasks(
        *(read_table(spark, data_dir, name) for name in ("real_acct", *sources))
    )


def _load_cohort_details(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Aggregate one source by account and year, and filter it to the cohort.

    Uses an inner join because Spark would push a semi-join below the aggregation and shuffle the raw rows.
    """
    details = SOURCES[source](spark, data_dir).by(ACCOUNT_YEAR)
    with detail_partitioning(spark, data_dir, [source]):
        return checkpoint(details.join(select_cohort(homes(spark, data_dir)), "acct"))


def combine_details(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int],
    sources: Sequence[str] = tuple(SOURCES),
) -> DataFrame:
    """Return one row per account and year found in any source, with nulls for the sources that have no match."""
    pivots = [SOURCES[name](spark, data_dir) for name in sources]
    return combine_pivots(pivots, ACCOUNT_YEAR).where(col("yr").isin(*years))


def published_details(
    spark: SparkSession,
    data_dir: str,
    accounts: DataFrame,
    years: Sequence[int],
    salt: str,
) -> DataFrame:
    """Return the combined details for ``accounts`` with pseudonymized IDs. ``accounts`` must be distinct."""
    details = combine_details(spark, data_dir, years).join(accounts, "acct")
    return details.withColumnRenamed("yr", "year").withColumn(
        "acct", pseudonymize("acct", salt)
    )


def write_yearly_details(
    details: DataFrame, output_dir: str, years: Sequence[int]
) -> dict[str, str]:
    """Write one CSV output per year and return the paths keyed by output name.

    Rows are sorted by pseudonym within each partition so that row order does not leak account identities.
    """
    paths = {year: f"{output_dir}/building_details_{year}" for year in years}
    for year, path in paths.items():
        write_csv(
            details.where(col("year") == year).sortWithinPartitions("acct"),
            path,
            resume=True,
        )
    return {path.rpartition("/")[2]: path for path in paths.values()}


def exterior_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum built areas into seven categories per cohort home and year."""
    return _load_cohort_details(spark, data_dir, "exterior")


def room_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return floor, room and fireplace counts and an elevator flag per cohort home and year."""
    return _load_cohort_details(spark, data_dir, "fixtures")


def structure_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the condition, grade, foundation, walls, heating and cooling of each cohort home's main building."""
    return _load_cohort_details(spark, data_dir, "structural_elem1")


def building_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str = DEMO_SALT,
) -> DataFrame:
    """Materialize the cohort's pseudonymized building details and publish one CSV output per year."""
    run_dir = output_dir or new_run_dir(spark, "building_details")
    settings = {"input": data_dir, "salt": salt}
    claim_output_dir(spark, run_dir, settings)
    with detail_partitioning(spark, data_dir):
        details = materialize(
            spark,
            f"{run_dir}/stages/building_details",
            lambda: published_details(
                spark, data_dir, select_cohort(homes(spark, data_dir)), YEARS, salt
            ),
            settings,
            partition_by=["year"],
        )
    write_yearly_details(details, f"{run_dir}/competitors", YEARS)
    return details
