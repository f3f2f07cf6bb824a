"""Forecast each home's next assessed value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    exp,
    get,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from statloom.evaluation.regression import mean_squared_error
from statloom.functions.conditions import null_if
from statloom.functions.numeric import clamp, finite_or_null
from statloom.functions.text import pseudonymize
from statloom.models.glm import fit_smooth_loss
from statloom.numerics import losses
from statloom.operators.aggregates import with_group_aggregates
from statloom.operators.columns import derive_columns
from statloom.operators.sampling import split
from statloom.plans import DEFAULT_SEED, report_findings
from statloom.plans.housing.details import combine_details
from statloom.plans.housing.history import build_history
from statloom.plans.housing.release import SPLIT_FRACTIONS, as_submission
from statloom.plans.housing.roll import DEMO_SALT, YEARS, clean_appraisals, homes
from statloom.session import checkpoint, new_run_dir
from statloom.sources.delimited import write_csv

*EARLIER_YEARS, TARGET_YEAR = YEARS

# Smoothing weight: a neighbourhood's mean outweighs the global prior once it has more than this many homes.
PRIOR_HOME_COUNT = 2

# Log changes further than this from the median are outliers (rebuilds or data errors), not neighbourhood trends.
TYPICAL_SPREAD = 0.15

# Maximum absolute difference between a forecast and its baseline value, on the log scale.
MAX_CHANGE = 3.0


def _prior_year_record(year: int) -> Column:
    """Return a struct of a prior year's metrics, or null if that year has no positive value.

    Building value plus land value takes precedence over the reported total when both are positive.
    """
    building_value = col(f"building_value_{year}")
    land_value = col(f"land_value_{year}")
    value = when(
        (building_value > 0) & (land_value > 0), building_value + land_value
    ).otherwise(col(f"assessed_{year}"))
    fields = {
        "years_since": lit(TARGET_YEAR - year),
        "log_value": log(value),
        "log_area": log(f"building_area_{year}"),
        "land_share": try_divide(land_value, value),
        "protested": col(f"protested_{year}"),
    }
    return when(value > 0, struct(*(expr.alias(name) for name, expr in fields.items())))


def _with_latest_records(df: DataFrame) -> DataFrame:
    """Add the two latest prior-year records, plus ``level`` and ``growth`` (training rows only, to avoid leakage)."""
    return derive_columns(
        df,
        records=array_compact(array(*map(_prior_year_record, reversed(EARLIER_YEARS)))),
        latest=get("records", 0),
        previous=get("records", 1),
        known_target=when(col("subset") == "train", col("target")),
        level=log("known_target"),
        growth=(col("level") - col("latest.log_value")) / col("latest.years_since"),
    )


def _with_neighborhood_effects(
    df: DataFrame, global_growth: float, global_level: float
) -> DataFrame:
    """Add the neighbourhood's smoothed leave-one-out mean deviation from the global growth and level.

    Only training rows contribute to the means.
    """
    excess_growth = col("growth") - global_growth
    deviations = {
        "local_growth": when(F.abs(excess_growth) < TYPICAL_SPREAD, excess_growth),
        "local_level": col("level") - global_level,
    }
    agg_exprs = {
        name: struct(F.sum(expr).alias("sum"), count(expr).alias("n"))
        for name, expr in deviations.items()
    }
    leave_one_out_means = {
        name: (col(name)["sum"] - zeroifnull(expr))
        / (col(name)["n"] - expr.isNotNull().cast("int") + PRIOR_HOME_COUNT)
        for name, expr in deviations.items()
    }
    return with_group_aggregates(df, ["subneighborhood"], **agg_exprs).withColumns(
        leave_one_out_means
    )


def _build_features() -> Column:
    """Build the feature array for predicting the log change from a home's latest value, or the global mean if none."""
    latest = col("latest")
    log_area = log(f"building_area_{TARGET_YEAR}")
    history_features = [
        latest["years_since"],
        latest["years_since"] * col("local_growth"),
        clamp(
            latest["log_value"] - col("previous.log_value"),
            -2 * TYPICAL_SPREAD,
            2 * TYPICAL_SPREAD,
        ),
        clamp(latest["land_share"], 0.0, 1.0),
        latest["protested"],
        log_area - latest["log_area"],
    ]
    cold_start_features = [
        lit(1.0),
        col("local_level"),
        coalesce(log_area, F.expr("ln(floor_area_primary + floor_area_upper)")),
    ]
    detail_features = [
        col(f"protested_{TARGET_YEAR}"),
        log(f"land_area_{TARGET_YEAR}"),
        log1p(F.expr("full_bath + half_bath / 2")),
        col("garage_area") > 0,
        log1p(TARGET_YEAR - null_if("year_built", 0)),
        col("year_remodeled") >= TARGET_YEAR - 1,
    ]
    features = [
        *history_features,
        *(when(latest.isNull(), feature) for feature in cold_start_features),
        *detail_features,
    ]
    return array(*(zeroifnull(feature.cast("double")) for feature in features))


def assessment_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    salt: str = DEMO_SALT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict each home's target-year assessment from its history and building details, and write the submission.

    The model approximates a median regression of the log change, since a few records are off by a factor of ten.
    Only training targets are used. The split and the pseudonyms match a release with the same seed and salt.
    """
    run_dir = output_dir or new_run_dir(spark, "assessment_forecast")
    history_df = build_history(clean_appraisals(homes(spark, data_dir)), YEARS, salt)
    details_df = combine_details(
        spark, data_dir, [TARGET_YEAR], ["exterior", "fixtures", "building_res"]
    )
    df = _with_latest_records(
        split(
            checkpoint(history_df.join(details_df, "acct", "left")),
            "acct",
            SPLIT_FRACTIONS,
            seed,
        )
    )
    global_stats_df = df.agg(
        F.round(percentile_approx("growth", 0.5), 2), avg("level"), avg("known_target")
    )
    median_growth, mean_level, mean_target = (
        value or 0.0 for value in global_stats_df.collect()[0]
    )

    log_baseline = coalesce("latest.log_value", lit(mean_level))
    features_df = derive_columns(
        _with_neighborhood_effects(df, median_growth, mean_level),
        start=log_baseline,
        features=_build_features(),
    )
    model_input_df = checkpoint(
        features_df.select("acct", "subset", "target", "level", "start", "features")
    )
    train_df = model_input_df.where("level is not null")
    log_change = col("level") - col("start")
    fit = fit_smooth_loss(
        train_df,
        log_change,
        "features",
        losses.soft_absolute(0.02),
        l2=0.01,
        tolerance=1e-3,
    )
    forecast = finite_or_null(
        exp(col("start") + clamp("prediction", -MAX_CHANGE, MAX_CHANGE))
    )
    scored_df = fit.transform(model_input_df).withColumn(
        "prediction", coalesce(forecast, lit(mean_target))
    )
    predictions_df = scored_df.select("acct", "subset", "target", "prediction")

    test_df = predictions_df.where("subset = 'test'")
    write_csv(
        as_submission(
            test_df.withColumn("acct", pseudonymize("acct", salt)), "prediction"
        ),
        f"{run_dir}/submission",
    )
    rmse_df = test_df.agg(
        sqrt(mean_squared_error("target")),
        sqrt(mean_squared_error("target", lit(mean_target))),
    )
    report_findings(
        spark,
        run_dir,
        "test_rmse",
        dict(zip(("model", "constant"), rmse_df.collect()[0])),
    )
    return predictions_df
