"""Ingest the appraisal office's yearly zip archives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from statloom.plans.housing.roll import SINGLE_FAMILY, YEARS, clean_appraisals
from statloom.sources.archives import read_zipped, union_periods
from statloom.sources.stages import claim_output_dir, materialize, publish

ACCOUNT_MEMBER = "real_acct.txt"

# Map the alternative headers used in some years to the canonical column names.
ALIASES = {"bld_area": "bld_ar", "land_area": "land_ar"}

# Required columns for each table. Identifiers and codes are strings, even when they look numeric.
ACCOUNT_SCHEMA = """
    acct string, yr int, site_addr_1 string, site_addr_2 string, site_addr_3 string, school_dist string,
    map_facet string, key_map string, neighborhood_code string, neighborhood_grp string, market_area_1 string,
    yr_impr int, bld_ar double, land_ar double, bld_val double, land_val double, assessed_val double, protested string
"""
DETAIL_SCHEMAS = {
    "exterior": "acct string, bld_num int, sar_dscr string, area double",
    "fixtures": "acct string, bld_num int, type_dscr string, units double",
    "building_res": "acct string, bld_num int, qa_cd string, dscr string, date_erected int, yr_remodel string",
    "structural_elem1": "acct string, bld_num int, type string, category_dscr string, code int",
}


def ingest_archives(
    spark: SparkSession, archive_pattern: str, output_dir: str
) -> DataFrame:
    """Save the cleaned single-family rows from all matching zip archives, or load the output if it already exists.

    Rows are rebalanced before cleaning and writing, so an oversized archive only skews the extraction step.
    """

    def build_appraisals() -> DataFrame:
        single_family_filter = {"state_class": SINGLE_FAMILY}
        raw_df = read_zipped(
            spark,
            archive_pattern,
            ACCOUNT_MEMBER,
            ACCOUNT_SCHEMA,
            aliases=ALIASES,
            where=single_family_filter,
        )
        return clean_appraisals(raw_df.hint("rebalance", "yr"))

    return materialize(
        spark,
        f"{output_dir}/appraisals",
        build_appraisals,
        {"archives": archive_pattern},
        partition_by=["yr"],
    )


def unpack_archives(
    spark: SparkSession,
    accounts_pattern: str,
    buildings_pattern: str,
    data_dir: str,
    years: Sequence[int] = YEARS,
) -> None:
    """Extract the archives into the five raw tables that the housing jobs read; a rerun skips completed tables.

    ``accounts_pattern`` and ``buildings_pattern`` are archive paths or globs with a ``{year}`` placeholder.
    """
    claim_output_dir(
        spark,
        data_dir,
        {
            "accounts": accounts_pattern,
            "buildings": buildings_pattern,
            "years": sorted(years),
        },
    )
    sources = {"real_acct": (accounts_pattern, f"{ACCOUNT_SCHEMA}, state_class string")}
    sources |= {
        table_name: (buildings_pattern, schema)
        for table_name, schema in DETAIL_SCHEMAS.items()
    }
    for table_name, (pattern, schema) in sources.items():
        dfs_by_year = {
            year: read_zipped(
                spark,
                pattern.replace("{year}", str(year)),
                f"{table_name}.txt",
                schema,
                aliases=ALIASES,
            )
            for year in years
        }
        df = union_periods(dfs_by_year, "yr").hint("rebalance", "yr")
        publish(
            spark, f"{data_dir}/{table_name}.parquet", df.write.parquet, resume=True
        )
