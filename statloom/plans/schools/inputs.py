"""Readers and column definitions for the school tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from statloom.functions import ColumnOrName, as_column
from statloom.functions.draws import md5_hash32
from statloom.functions.numeric import is_finite
from statloom.operators.columns import keep_finite
from statloom.sources.tables import read_table

SCORE = "percent_proficient"
PASS_THRESHOLD = 50
TEST_SPLITS = ("public", "private")

CORE_FEATURES = (
    "percent_free_lunch",
    "attendance_rate",
    "percent_with_disabilities",
    "teacher_turnover_rate",
)
EXAM_CATEGORIES = ("subgroup_name", "assessment_name")
GRADES = tuple(f"grade_{grade:02d}" for grade in range(1, 13))
COORDINATE_COLUMNS = ("map_x", "map_y")


def is_passing(score: ColumnOrName = SCORE) -> Column:
    """Return whether an actual or predicted score meets the pass threshold."""
    return as_column(score) >= PASS_THRESHOLD


def is_held_out() -> Column:
    """Return whether a school is in the 25% holdout set, using the MD5 of its ID so any tool can reproduce it."""
    return md5_hash32("school") < 2**30


def get_numeric_covariates(covariates: DataFrame) -> list[str]:
    """Return the names of the non-string columns, excluding map coordinates."""
    return [
        name
        for name, dtype in covariates.dtypes
        if dtype != "string" and name not in COORDINATE_COLUMNS
    ]


def scores(spark: SparkSession, data_dir: str, splits: Sequence[str] = ()) -> DataFrame:
    """Read the assessments in the given splits, or in all splits by default."""
    df = read_table(spark, data_dir, "school_scores")
    return df.where(col("split").isin(*splits)) if splits else df


def read_labelled_scores(
    spark: SparkSession, data_dir: str, splits: Sequence[str]
) -> DataFrame:
    """Read the assessments in the given splits that have a finite score."""
    return scores(spark, data_dir, splits).where(is_finite(SCORE))


def read_schools(
    spark: SparkSession, data_dir: str, finite_columns: Sequence[str] = ()
) -> DataFrame:
    """Read school covariates, keeping rows where all ``finite_columns`` are finite."""
    return keep_finite(read_table(spark, data_dir, "school_covariates"), finite_columns)


def read_schools_with_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all schools, left-joined to their district covariates."""
    return read_schools(spark, data_dir).join(
        read_table(spark, data_dir, "district_covariates"), "district", "left"
    )


def read_scores_with_features(
    spark: SparkSession, data_dir: str, features: Sequence[str], splits: Sequence[str]
) -> DataFrame:
    """Join assessments in the given splits to school features, keeping rows with a finite score and features."""
    features_df = read_schools(spark, data_dir, features).select("school", *features)
    return read_labelled_scores(spark, data_dir, splits).join(features_df, "school")


def read_train_test(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str],
    train: Sequence[str] = ("train",),
    test: Sequence[str] = TEST_SPLITS,
) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`read_scores_with_features` into training and test DataFrames."""
    df = read_scores_with_features(spark, data_dir, features, ())
    return df.where(col("split").isin(*train)), df.where(col("split").isin(*test))
