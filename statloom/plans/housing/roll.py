"""Read and clean the appraisal roll of single-family homes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statloom.functions.conditions import null_if
from statloom.functions.numeric import is_finite, parse_int
from statloom.functions.text import trim, trim_to_null
from statloom.sources.tables import read_table

# State class code for single-family homes, and the appraisal years; the last is the target year.
SINGLE_FAMILY = "A1"
YEARS = (2015, 2016, 2017, 2018, 2019)

# Anyone who knows the salt can re-identify pseudonymised values, so a production release must pass a secret salt.
DEMO_SALT = "demo-salt"


def homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read single-family home records and trim their account IDs. Duplicates are kept."""
    single_family_df = read_table(spark, data_dir, "real_acct").where(
        col("state_class") == SINGLE_FAMILY
    )
    return single_family_df.drop("state_class").withColumn("acct", trim("acct"))


def clean_appraisals(raw_df: DataFrame) -> DataFrame:
    """Trim, cast and rename raw appraisal columns. Area codes stay strings to preserve leading zeros."""
    cleaned_cols = {
        "acct": trim("acct"),
        "school_dist": parse_int("school_dist"),
        "map_facet": trim_to_null("map_facet"),
        "protested": null_if("protested", "") == "Y",
    }
    return raw_df.withColumns(cleaned_cols).withColumnsRenamed(
        {"bld_ar": "bld_area", "land_ar": "land_area"}
    )


def select_cohort(appraisals_df: DataFrame, target_year: int = YEARS[-1]) -> DataFrame:
    """Return the distinct accounts with a finite assessed value in the target year."""
    return (
        appraisals_df.where((col("yr") == target_year) & is_finite("assessed_val"))
        .select("acct")
        .distinct()
    )
