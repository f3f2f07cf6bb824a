"""Build the assessment history: one row per home, with a column per measure and year."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statloom.functions.numeric import finite_or_null
from statloom.functions.text import pseudonymize
from statloom.operators.reshape import history_panel
from statloom.plans.housing.roll import DEMO_SALT, YEARS, clean_appraisals, homes
from statloom.session import new_run_dir
from statloom.sources.stages import materialize

# Map published column names to source appraisal columns, for the yearly amounts and the area codes.
AMOUNT_COLUMNS = {
    "building_area": "bld_area",
    "land_area": "land_area",
    "building_value": "bld_val",
    "land_value": "land_val",
    "assessed": "assessed_val",
}
AREA_CODES = {
    "zone": "map_facet",
    "subneighborhood": "neighborhood_code",
    "neighborhood": "neighborhood_grp",
    "region": "market_area_1",
}


def build_history(
    appraisals_df: DataFrame, years: Sequence[int], salt: str
) -> DataFrame:
    """Pivot cleaned appraisals by year in one aggregation; duplicate account-years resolve to each column's maximum."""
    long_df = appraisals_df.select(
        "acct",
        "yr",
        "protested",
        "school_dist",
        *(
            finite_or_null(source_col).alias(name)
            for name, source_col in AMOUNT_COLUMNS.items()
        ),
        *(col(source_col).alias(name) for name, source_col in AREA_CODES.items()),
    )
    wide_df = history_panel(
        long_df,
        "acct",
        "yr",
        years,
        [*AMOUNT_COLUMNS, "protested"],
        latest=["school_dist", *AREA_CODES],
    )
    pseudonymized_df = wide_df.withColumns(
        {name: pseudonymize(name, salt) for name in AREA_CODES}
    )
    return pseudonymized_df.withColumn("target", col(f"assessed_{years[-1]}")).where(
        "target is not null"
    )


def assessment_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str = DEMO_SALT,
) -> DataFrame:
    """Save the history of each home assessed in the target year, without addresses and with pseudonymised geography."""
    return materialize(
        spark,
        f"{output_dir or new_run_dir(spark, 'assessment_history')}/assessment_history",
        lambda: build_history(clean_appraisals(homes(spark, data_dir)), YEARS, salt),
        {"input": data_dir, "salt": salt},
    )
