"""District type classification from pupil and staff features, and school likelihoods given district type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, try_divide, var_pop, when

from statloom.features.scaling import fit_scaler
from statloom.functions import all_of, total
from statloom.functions.probability import (
    log_multinomial_pmf,
    log_normal_pdf,
    log_poisson_pmf,
)
from statloom.models.bagged_trees import bag_trees
from statloom.models.knn import kernel_knn_join, knn_votes
from statloom.operators.aggregates import with_group_aggregates, summarize
from statloom.plans import DEFAULT_SEED
from statloom.plans.schools.inputs import is_held_out, read_schools
from statloom.session import checkpoint

LABEL = "district_type"
FEATURES = (
    "percent_free_lunch",
    "percent_english_language_learners",
    "teacher_turnover_rate",
)
STAFF_COUNTS = (
    "number_of_teachers",
    "number_of_counselors",
    "number_of_social_workers",
)


def kernel_knn_classifier(
    spark: SparkSession,
    data_dir: str,
    kernel: str = "polynomial",
    degree: int = 2,
    gamma: float = 0.5,
    neighbors: int = 3,
) -> DataFrame:
    """Predict district types with k-nearest neighbours, using a kernel-induced distance to the training schools."""
    schools_df = read_schools(spark, data_dir, FEATURES).select(
        "school", LABEL, *FEATURES
    )
    is_train = col(LABEL).isNotNull() & ~is_held_out()
    scaled_df = fit_scaler(schools_df.where(is_train), FEATURES).transform(schools_df)
    test_train_dfs = scaled_df.where(~is_train), scaled_df.where(is_train)
    neighbors_df = checkpoint(
        kernel_knn_join(
            *test_train_dfs,
            "school",
            FEATURES,
            neighbors,
            [LABEL],
            kernel,
            degree,
            gamma,
        )
    )
    votes_df = knn_votes(
        neighbors_df, ["school", LABEL], f"neighbor_{LABEL}", [neighbors]
    )
    max_distance_df = summarize(
        neighbors_df, ["school"], kernel_distance=F.max("kernel_distance")
    )
    return votes_df.join(max_distance_df, "school").selectExpr(
        "school",
        f"{LABEL} as actual",
        "prediction as predicted",
        "votes",
        "kernel_distance",
    )


def out_of_bag_vote(
    spark: SparkSession,
    data_dir: str,
    trees: int = 200,
    depth: int = 6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict district types by majority vote of bagged trees and estimate the out-of-bag error."""
    schools_df = (
        read_schools(spark, data_dir, FEATURES)
        .select("school", LABEL, *FEATURES)
        .dropna()
    )
    oob_df = checkpoint(
        bag_trees(schools_df, LABEL, FEATURES, "school", trees, seed, depth).out_of_bag(
            schools_df
        )
    )
    misclassified = (col("oob_prediction") != col(LABEL)).cast("double")
    return with_group_aggregates(oob_df, oob_error=avg(misclassified)).selectExpr(
        "school",
        f"{LABEL} as actual",
        "prediction as bagged",
        "votes as bagged_votes",
        "n_out",
        "oob_prediction as oob_predicted",
        "oob_votes",
        "oob_error",
    )


def school_record_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log-likelihood of each school's attendance, staff count and staff mix given its district type."""
    has_valid_counts = all_of(
        (col(name) >= 0) & (col(name) % 1 == 0) for name in STAFF_COUNTS
    )
    valid_df = (
        read_schools(spark, data_dir, ["attendance_rate", *STAFF_COUNTS])
        .where(has_valid_counts)
        .where("n_pupils > 0")
    )
    total_staff = total(map(col, STAFF_COUNTS))
    stats_df = with_group_aggregates(
        valid_df.dropna(subset=LABEL),
        [LABEL],
        mean=avg("attendance_rate"),
        variance=when(
            F.min("attendance_rate") < F.max("attendance_rate"),
            var_pop("attendance_rate"),
        ),
        staffing=F.sum(total_staff) / F.sum("n_pupils"),
        shares=array(
            *(try_divide(F.sum(name), F.sum(total_staff)) for name in STAFF_COUNTS)
        ),
    )
    log_likelihoods = {
        "attendance_ll": log_normal_pdf(
            "attendance_rate", col("mean"), col("variance")
        ),
        "staff_ll": log_poisson_pmf(total_staff, col("n_pupils") * col("staffing")),
        "mix_ll": log_multinomial_pmf(array(*STAFF_COUNTS), "shares"),
    }
    return stats_df.withColumns(log_likelihoods).select(
        "school",
        LABEL,
        *log_likelihoods,
        total(map(col, log_likelihoods)).alias("log_likelihood"),
    )
