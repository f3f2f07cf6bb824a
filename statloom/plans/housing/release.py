"""Publish the property records as a prediction competition dataset.

The output has three subdirectories: ``competitors`` holds the public files, ``host`` holds the solution and an example
submission, and ``stages`` holds private intermediate tables, with raw account IDs, from which a rerun resumes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from statloom.functions.text import pseudonymize
from statloom.models.means import fit_mean_model
from statloom.operators.sampling import split
from statloom.operators.sets import bind_rows
from statloom.plans import DEFAULT_SEED
from statloom.plans.housing.details import (
    SOURCES,
    detail_partitioning,
    published_details,
    write_yearly_details,
)
from statloom.plans.housing.history import assessment_history, build_history
from statloom.plans.housing.roll import DEMO_SALT, YEARS, clean_appraisals, homes
from statloom.session import new_run_dir
from statloom.sources.delimited import read_written_csv, write_csv
from statloom.sources.stages import claim_output_dir, materialize
from statloom.sources.tables import create_literal_table

SPLIT_FRACTIONS = {"train": 0.6, "test": 0.4}
STAGES = ("appraisals", "assessment_history", "building_details")

# Measures whose target-year values would leak the target.
TARGET_LEAKAGE_MEASURES = ("assessed", "building_value", "land_value")


def publish_history(
    history_df: DataFrame, output_dir: str, target_year: int, salt: str, seed: int
) -> dict[str, DataFrame]:
    """Split the history, write the four competition files and return them reloaded, keyed by name."""
    split_df = split(history_df, "acct", SPLIT_FRACTIONS, seed).withColumn(
        "acct", pseudonymize("acct", salt)
    )
    # Sort by pseudonym so that row order does not leak the original account IDs.
    train_df, test_df = (
        split_df.where(col("subset") == name)
        .drop("subset")
        .sortWithinPartitions("acct")
        for name in SPLIT_FRACTIONS
    )
    leakage_cols = (
        "target",
        *(f"{measure}_{target_year}" for measure in TARGET_LEAKAGE_MEASURES),
    )
    outputs = {
        "competitors/assessment_history_train": train_df,
        "competitors/assessment_history_test": test_df.drop(*leakage_cols),
        "host/solution": as_submission(test_df, "target"),
        "host/example": as_submission(
            fit_mean_model(train_df, "target").transform(test_df), "prediction"
        ),
    }
    for path, df in outputs.items():
        write_csv(df, f"{output_dir}/{path}", resume=True)
    return {
        path.partition("/")[2]: read_written_csv(
            history_df.sparkSession, f"{output_dir}/{path}", df.schema
        )
        for path, df in outputs.items()
    }


def as_submission(df: DataFrame, value_col: str) -> DataFrame:
    """Select the account and value columns as the submission's ``ACCOUNT`` and ``TARGET``."""
    return df.select(col("acct").alias("ACCOUNT"), col(value_col).alias("TARGET"))


def run_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    years: Sequence[int] = YEARS,
    salt: str = DEMO_SALT,
    seed: int = DEFAULT_SEED,
    stop_after: str | None = None,
) -> dict[str, DataFrame]:
    """Run the release pipeline, optionally stopping after one of the ``STAGES``, and return the outputs keyed by name.

    A rerun with the same settings reuses completed stages and files and writes only the missing ones.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"stop_after must be one of {STAGES}.")
    years = sorted(years)
    settings = {"input": data_dir, "years": years, "salt": salt, "seed": seed}
    claim_output_dir(spark, output_dir, settings)

    def run_stage(
        name: str,
        build: Callable[[], DataFrame],
        *partition_by: str,
        sources: Sequence[str] = (),
    ) -> DataFrame:
        # Count the input only if the stage needs building, and keep the partition sizing active until it is written.
        def build_with_partitioning() -> DataFrame:
            exit_stack.enter_context(detail_partitioning(spark, data_dir, sources))
            return build()

        with ExitStack() as exit_stack:
            return materialize(
                spark,
                f"{output_dir}/stages/{name}",
                build_with_partitioning,
                settings,
                partition_by,
            )

    def build_appraisals() -> DataFrame:
        return clean_appraisals(homes(spark, data_dir).where(col("yr").isin(years)))

    outputs = {"appraisals": run_stage("appraisals", build_appraisals, "yr")}
    if stop_after == "appraisals":
        return outputs

    history_df = run_stage(
        "assessment_history", lambda: build_history(outputs["appraisals"], years, salt)
    )
    outputs["assessment_history"] = history_df
    if stop_after == "assessment_history":
        return outputs

    cohort_df = history_df.select("acct")
    build_details = partial(published_details, spark, data_dir, cohort_df, years, salt)
    details_df = run_stage(
        "building_details", build_details, "year", sources=tuple(SOURCES)
    )
    if stop_after == "building_details":
        return outputs | {"building_details": details_df}

    for name, path in write_yearly_details(
        details_df, f"{output_dir}/competitors", years
    ).items():
        outputs[name] = read_written_csv(spark, path, details_df.schema, multiline=True)
    return outputs | publish_history(history_df, output_dir, years[-1], salt, seed)


def competition_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str = DEMO_SALT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Publish the history as train, test, solution and example files, and return one row per published account."""
    run_dir = output_dir or new_run_dir(spark, "competition_release")
    claim_output_dir(spark, run_dir, {"input": data_dir, "salt": salt, "seed": seed})
    history_df = assessment_history(spark, data_dir, f"{run_dir}/stages", salt)
    outputs = publish_history(history_df, run_dir, YEARS[-1], salt, seed)
    train_df = outputs["assessment_history_train"].selectExpr(
        "acct as account", "'train' as subset", "target"
    )
    test_df = outputs["assessment_history_test"].selectExpr(
        "acct as account", "'test' as subset"
    )
    labelled_test_df = test_df.join(
        outputs["solution"].toDF("account", "target"), "account", "left"
    )
    return bind_rows(
        train_df,
        labelled_test_df.join(
            outputs["example"].toDF("account", "example"), "account", "left"
        ),
    )


def property_release_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = YEARS,
    salt: str = DEMO_SALT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run the release through the history stage, resume it to completion, and return each output's row and column counts."""
    run_dir = output_dir or new_run_dir(spark, "property_release")
    run_release(
        spark, data_dir, run_dir, years, salt, seed, stop_after="assessment_history"
    )
    outputs = run_release(spark, data_dir, run_dir, years, salt, seed)
    output_rows_df = bind_rows(
        *(df.select(lit(name).alias("output_name")) for name, df in outputs.items())
    )
    column_counts_df = create_literal_table(
        spark,
        ((name, len(df.columns)) for name, df in outputs.items()),
        "output_name string, n_columns int",
    )
    counts_df = column_counts_df.join(
        output_rows_df.groupBy("output_name").count(), "output_name", "left"
    )
    return counts_df.select(
        "output_name", zeroifnull("count").alias("n_rows"), "n_columns"
    )
