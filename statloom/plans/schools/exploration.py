"""Exploratory analysis of schools and scores, and data preparation for modelling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from statloom.features.design import fit_design
from statloom.functions import total
from statloom.functions.numeric import finite_or_null
from statloom.numerics.moments import correlations
from statloom.operators.aggregates import histogram, n_distinct, summarize
from statloom.operators.columns import derive_columns, of_type, resolve_selectors
from statloom.operators.profile import profile
from statloom.operators.reshape import pivot_longer, pivot_wider
from statloom.operators.sampling import bootstrap, sample_n, split
from statloom.plans import DEFAULT_SEED
from statloom.plans.schools.inputs import (
    EXAM_CATEGORIES,
    GRADES,
    COORDINATE_COLUMNS,
    SCORE,
    read_labelled_scores,
    read_schools,
    read_schools_with_districts,
    scores,
)
from statloom.session import checkpoint, new_run_dir
from statloom.sources.delimited import normalize_column_names
from statloom.sources.tables import ensure_parallelism

SUBGROUPS = ("All Pupils", "Girls", "Boys", "Low Income", "Not Low Income")
SPLIT_FRACTIONS = {"train": 0.6, "validation": 0.2, "test": 0.2}


def school_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the school table: missing and distinct values, moments, quartiles and string lengths."""
    return profile(read_schools(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Compute a histogram of training scores for each pupil subgroup, using shared equal-width bins."""
    return histogram(scores(spark, data_dir, ["train"]), SCORE, bins, ["subgroup_name"])


def score_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the training scores by district type, subgroup and exam."""
    schools_df = read_schools(spark, data_dir).select(
        "school", "district_type", "county"
    )
    return summarize(
        scores(spark, data_dir, ["train"])
        .withColumn(SCORE, finite_or_null(SCORE))
        .join(schools_df, "school", "left"),
        ["district_type", *EXAM_CATEGORIES],
        n_rows=count("*"),
        n_schools=n_distinct("school"),
        n_counties=n_distinct("county"),
        total_students=F.sum("n_students"),
        mean_score=avg(SCORE),
        var_score=var_samp(SCORE),
        min_score=F.min(SCORE),
        max_score=F.max(SCORE),
    )


def subgroup_score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each school's mean training scores by pupil subgroup and add the gender and income gaps."""
    train_df = read_labelled_scores(spark, data_dir, ["train"])
    wide_df = pivot_wider(
        train_df, ["school"], "subgroup_name", SCORE, avg, levels=SUBGROUPS
    )
    return derive_columns(
        wide_df.toDF(*normalize_column_names(wide_df.columns)),
        gender_gap=col("girls") - col("boys"),
        income_gap=col("not_low_income") - col("low_income"),
    )


def enrollment_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot enrolment by school and grade, adding each grade's share and the number of pupils not in any grade."""
    grade_cols = ["pre_k", "k", *GRADES]
    enrolled = when(
        coalesce(*grade_cols).isNotNull(),
        total(zeroifnull(grade).cast("long") for grade in grade_cols),
    )
    wide_df = read_schools(spark, data_dir).select(
        "school", "n_pupils", enrolled.alias("enrolled"), *grade_cols
    )
    return pivot_longer(wide_df, grade_cols, "grade", "pupils").selectExpr(
        "school",
        "grade",
        "pupils",
        "try_divide(pupils, enrolled) as share",
        "n_pupils - enrolled as unaccounted",
    )


def covariate_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between numeric school and district covariates using pairwise-complete observations."""
    covariates_df = read_schools_with_districts(spark, data_dir).drop(
        *COORDINATE_COLUMNS
    )
    return correlations(
        covariates_df, resolve_selectors(covariates_df, of_type(NumericType))
    )


def design_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a long-format design matrix for all assessments and save the encoding fitted on the training split."""
    numeric_cols = [
        "n_students",
        "percent_free_lunch",
        "attendance_rate",
        "percent_diploma",
    ]
    categorical_cols = [*EXAM_CATEGORIES, "district_type"]
    joined_df = scores(spark, data_dir).join(
        read_schools_with_districts(spark, data_dir), "school", "left"
    )
    features_df = checkpoint(
        joined_df.select("assessment_id", "split", *numeric_cols, *categorical_cols)
    )
    design = fit_design(
        features_df.where("split = 'train'"), numeric_cols, categorical_cols
    )
    design.save(f"{output_dir or new_run_dir(spark, 'design_matrix')}/design")
    return design.long(features_df, "assessment_id")


def three_way_split(
    spark: SparkSession,
    data_dir: str,
    fractions: Mapping[str, float] = SPLIT_FRACTIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split all assessments into training, validation and test sets of exact sizes."""
    return split(
        scores(spark, data_dir).select("assessment_id", "school"),
        "assessment_id",
        fractions,
        seed,
    )


def fixed_size_sample(
    spark: SparkSession, data_dir: str, size: int = 3_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible random sample of an exact number of assessments."""
    sample_df = sample_n(scores(spark, data_dir), "assessment_id", size, seed)
    return sample_df.select("assessment_id", "school", *EXAM_CATEGORIES, SCORE)


def bootstrap_standard_errors(
    spark: SparkSession, data_dir: str, resamples: int = 200, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each exam's pupil-weighted mean score and its bootstrap standard error."""
    train_df = read_labelled_scores(spark, data_dir, ["train"]).where("n_students > 0")
    n_students = col("n_students").cast("double")
    return bootstrap(
        ensure_parallelism(
            train_df.select("assessment_id", "assessment_name", "n_students", SCORE)
        ),
        "assessment_id",
        lambda weight: try_divide(
            F.sum(weight * n_students * col(SCORE)), F.sum(weight * n_students)
        ),
        resamples,
        seed,
        by=["assessment_name"],
    )
