"""Post-competition disclosure of the pseudonym mapping and the depseudonymized release data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr

from statloom.functions.numeric import is_finite
from statloom.functions.text import pseudonymize
from statloom.operators.aggregates import summarize
from statloom.operators.reshape import pivot_longer
from statloom.plans import DEFAULT_SEED
from statloom.plans.housing.history import AREA_CODES, assessment_history
from statloom.plans.housing.release import publish_history
from statloom.plans.housing.roll import DEMO_SALT, YEARS, clean_appraisals, homes
from statloom.session import checkpoint, new_run_dir
from statloom.sources.delimited import write_csv
from statloom.sources.stages import claim_output_dir, publish

# Map each pseudonymized field to its column name in the released files.
PSEUDONYMIZED_FIELDS = {"account": "acct"} | {name: name for name in AREA_CODES}
RELEASED_TABLES = ("assessment_history_train", "assessment_history_test")


def build_pseudonym_mapping(
    appraisals: DataFrame, target_year: int, salt: str
) -> DataFrame:
    """Return ``(field, raw_value, pseudonym, n_accounts)`` for every pseudonymized value released for the cohort."""
    area_code_aggs = {name: F.max(source) for name, source in AREA_CODES.items()}
    target_appraisals = appraisals.where(col("yr") == target_year)
    accounts = summarize(
        target_appraisals,
        ["acct"],
        assessed=bool_or(is_finite("assessed_val")),
        **area_code_aggs,
    ).where("assessed")
    wide_df = accounts.select(
        *(col(column).alias(field) for field, column in PSEUDONYMIZED_FIELDS.items())
    )
    long_df = pivot_longer(
        wide_df, list(PSEUDONYMIZED_FIELDS), "field", "raw_value"
    ).where("raw_value is not null")
    value_counts = summarize(long_df, ["field", "raw_value"], n_accounts=count("*"))
    return value_counts.select(
        "field",
        "raw_value",
        pseudonymize("raw_value", salt).alias("pseudonym"),
        "n_accounts",
    )


def depseudonymize(released: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace pseudonyms with their raw values, preserving nulls. Raise ``ValueError`` on an unmapped pseudonym."""
    df = released
    for field, column in PSEUDONYMIZED_FIELDS.items():
        lookup = mapping.where(col("field") == field).selectExpr(
            f"pseudonym as {column}", f"raw_value as _raw_{column}"
        )
        df = df.join(lookup, column, "left")
    df = checkpoint(df)
    unmatched_aggs = {
        field: expr(f"count({column}) - count(_raw_{column})")
        for field, column in PSEUDONYMIZED_FIELDS.items()
    }
    if unmatched_counts := {
        field: n
        for field, n in summarize(df, **unmatched_aggs).first().asDict().items()
        if n
    }:
        raise ValueError(
            f"The mapping lacks the pseudonyms of these numbers of rows: {unmatched_counts}. Is the salt the same?"
        )
    return df.withColumns(
        {column: col(f"_raw_{column}") for column in PSEUDONYMIZED_FIELDS.values()}
    ).select(*released.columns)


def pseudonym_mapping_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str = DEMO_SALT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish the pseudonym mapping and depseudonymized data under ``disclosed``, separate from the competitor files.

    If ``output_dir`` holds a ``competition_release`` run, its files are reused; otherwise they are generated first.
    """
    run_dir = output_dir or new_run_dir(spark, "pseudonym_mapping_release")
    claim_output_dir(spark, run_dir, {"input": data_dir, "salt": salt, "seed": seed})
    history = assessment_history(spark, data_dir, f"{run_dir}/stages", salt)
    released = publish_history(history, run_dir, YEARS[-1], salt, seed)

    mapping = build_pseudonym_mapping(
        clean_appraisals(homes(spark, data_dir)), YEARS[-1], salt
    )
    disclosure_dir = f"{run_dir}/disclosed"
    publish(
        spark,
        f"{disclosure_dir}/mapping",
        mapping.write.partitionBy("field").parquet,
        resume=True,
    )
    mapping = (
        spark.read.schema(mapping.schema)
        .parquet(f"{disclosure_dir}/mapping")
        .select(*mapping.columns)
    )
    for name in RELEASED_TABLES:
        write_csv(
            depseudonymize(released[name], mapping),
            f"{disclosure_dir}/{name}",
            resume=True,
        )
    return mapping
