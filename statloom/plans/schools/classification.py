"""Classifiers for assessments and schools, and GLMs for counsellor counts and funding."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, log, struct, when

from statloom.evaluation.tuning import select_best_trial, cross_validate_logistic
from statloom.features.scaling import fit_scaler, standardize
from statloom.functions import all_of
from statloom.functions.draws import md5_hash32
from statloom.functions.numeric import is_finite
from statloom.models.bayes import build_gaussian_classifier, fit_poisson_classifier
from statloom.models.forests import fit_mllib
from statloom.models.glm import fit_glm, fit_svm
from statloom.models.kernel import fit_kernel_features, rbf_kernel
from statloom.numerics.moments import moments_by_group_to_dict
from statloom.operators.reshape import pivot_longer
from statloom.plans import DEFAULT_SEED
from statloom.plans.schools.inputs import (
    CORE_FEATURES,
    SCORE,
    read_labelled_scores,
    is_passing,
    read_schools,
    read_scores_with_features,
    read_train_test,
)
from statloom.session import checkpoint
from statloom.sources.tables import create_literal_table, ensure_parallelism

DISTRICT_FEATURES = (
    "percent_free_lunch",
    "percent_english_language_learners",
    "teacher_turnover_rate",
)
STAFF_COUNTS = (
    "number_of_teachers",
    "number_of_counselors",
    "number_of_social_workers",
)
MIN_CLASS_SIZE = 5


def logistic_cross_validation(
    spark: SparkSession, data_dir: str, folds: int = 5
) -> DataFrame:
    """Cross-validate a pass/fail logistic model over 100 L2 penalties and evaluate the best on the private split."""
    features_df = read_schools(spark, data_dir, CORE_FEATURES).select(
        "school", *CORE_FEATURES
    )
    train_df = ensure_parallelism(
        read_labelled_scores(spark, data_dir, ["train", "public"])
    ).join(features_df, "school")
    penalties = [10 ** (-2 + 8 * index / 99) for index in range(100)]
    trials = cross_validate_logistic(
        train_df,
        is_passing(),
        CORE_FEATURES,
        md5_hash32("assessment_id") % folds,
        penalties,
    )
    best_trial, test_accuracy = select_best_trial(trials), None
    if best_trial:
        test_df = best_trial.model.transform(
            read_scores_with_features(spark, data_dir, CORE_FEATURES, ["private"])
        )
        test_accuracy = test_df.agg(
            avg(((col("prediction") > 0.5) == is_passing()).cast("double"))
        ).collect()[0][0]
    return create_literal_table(
        spark,
        (
            (
                i,
                t.setting,
                1 - t.validation_error,
                t is best_trial,
                test_accuracy if t is best_trial else None,
            )
            for i, t in enumerate(trials)
        ),
        "grid_index int, penalty double, cv_accuracy double, chosen boolean, test_accuracy double",
    )


def linear_svm(spark: SparkSession, data_dir: str, penalty: float = 0.5) -> DataFrame:
    """Fit a linear SVM to predict pass/fail and flag the training rows that are support vectors."""
    joined_df = read_scores_with_features(spark, data_dir, CORE_FEATURES, ["train"])
    train_df = standardize(
        checkpoint(joined_df.select("assessment_id", SCORE, *CORE_FEATURES)),
        CORE_FEATURES,
    )
    predictions_df = fit_svm(train_df, is_passing(), CORE_FEATURES, penalty).transform(
        train_df
    )
    return predictions_df.withColumn(
        "label", when(is_passing(), 1).otherwise(-1)
    ).selectExpr(
        "assessment_id",
        "label",
        "prediction as score",
        "if(score > 0, 1, -1) as predicted",
        "label * score <= 1 as is_support",
    )


def nonlinear_classifiers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict pass/fail for the test assessments with a decision tree and an RBF kernel SVM."""
    train_df, test_df = read_train_test(spark, data_dir, CORE_FEATURES)
    train_df = checkpoint(train_df.select("assessment_id", SCORE, *CORE_FEATURES))
    scaler = fit_scaler(train_df, CORE_FEATURES)
    train_df, test_df = (
        scaler.transform(df).withColumn("passed", is_passing())
        for df in (train_df, test_df)
    )
    estimator = DecisionTreeClassifier(maxDepth=5, minInstancesPerNode=20, seed=seed)
    tree = fit_mllib(train_df, "passed", CORE_FEATURES, estimator, "assessment_id")
    margin = lit(None)
    if basis := fit_kernel_features(
        train_df, CORE_FEATURES, rbf_kernel(gamma=0.1), seed
    ):
        weighted_df = checkpoint(train_df.groupBy(*CORE_FEATURES, "passed").count())
        margin = fit_svm(
            weighted_df, "passed", basis.column(CORE_FEATURES), l2=0.5, weight="count"
        ).model.score()
    return tree.transform(test_df).select(
        "assessment_id",
        "passed",
        col("prediction").alias("tree"),
        (margin > 0).alias("kernel_svm"),
    )


def poisson_gamma_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress counsellor counts (Poisson GLM) and funding (Gamma GLM) on log enrolment and free-lunch percentage."""
    features = ["n_pupils", "percent_free_lunch"]
    schools_df = (
        read_schools(spark, data_dir, features)
        .where("n_pupils > 0")
        .withColumn("n_pupils", log("n_pupils"))
    )
    counselors = col("number_of_counselors")
    funding = col("local_funding_per_pupil")
    fits = {
        family: fit_glm(
            schools_df.where(is_finite(y) & in_support), y, features, family
        ).if_identified()
        for family, y, in_support in (
            ("poisson", counselors, counselors >= 0),
            ("gamma", funding, funding > 0),
        )
    }
    rows = (
        (family, term, fit.n, coefficient, 2 * fit.loss)
        for family, fit in fits.items()
        for term, coefficient in fit.model.coefficients.items()
    )
    return create_literal_table(
        spark,
        rows,
        "family string, term string, n bigint, estimate double, deviance double",
    )


def gaussian_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each school's district type with Gaussian naive Bayes and linear and quadratic discriminant analysis."""
    schools_df = read_schools(spark, data_dir, DISTRICT_FEATURES)
    moments_by_class = {
        label: moments
        for label, moments in moments_by_group_to_dict(
            schools_df, DISTRICT_FEATURES, "district_type"
        ).items()
        if moments.n >= MIN_CLASS_SIZE
    }
    model_types = ("naive", "lda", "qda")
    prediction_struct = struct(col("prediction").alias("predicted"), "posterior")
    for model_type in model_types:
        predictions_df = build_gaussian_classifier(
            DISTRICT_FEATURES, moments_by_class, model_type
        ).transform(schools_df)
        schools_df = predictions_df.withColumn(model_type, prediction_struct).drop(
            "prediction", "posterior"
        )
    return pivot_longer(
        schools_df.select("school", *model_types), model_types, "model"
    ).select("model", "school", "value.*")


def poisson_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each school's district type from its staff counts with Poisson naive Bayes."""
    has_valid_counts = all_of(
        (col(name) >= 0) & (col(name) % 1 == 0) for name in STAFF_COUNTS
    )
    valid_df = read_schools(spark, data_dir, STAFF_COUNTS).where(has_valid_counts)
    predictions_df = fit_poisson_classifier(
        valid_df, "district_type", STAFF_COUNTS
    ).transform(valid_df)
    return predictions_df.selectExpr(
        "school", "prediction as predicted", "posterior", "log_likelihood"
    )
