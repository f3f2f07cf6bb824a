"""Temperature time series per location: lag features, smoothing, gap filling and forecasting."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lit, sqrt, when

from statloom.evaluation.regression import mean_squared_error
from statloom.functions.dates import from_minutes, to_minutes
from statloom.models.penalized import fit_ridge_by_group
from statloom.operators.aggregates import summarize
from statloom.operators.joins import inner_join
from statloom.operators.series import with_time_lags, resample, with_rolling_median
from statloom.plans.weather.readings import LOCATION, READING_KEY, get_latest_readings
from statloom.session import checkpoint

LAGS = ("lag_1", "lag_3", "lag_24")

# Partition each series into four-week chunks to distribute it across tasks.
CHUNK_MINUTES = 28 * 24 * 60


def _with_lags(readings: DataFrame, lag_hours: tuple[int, ...]) -> DataFrame:
    return with_time_lags(
        readings,
        "temperature",
        to_minutes("reading_time"),
        {f"lag_{n}": 60 * n for n in lag_hours},
        LOCATION,
    )


def temperature_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add 1-, 3- and 24-hour temperature lags and the first and second differences to each reading."""
    return _with_lags(get_latest_readings(spark, data_dir), (1, 2, 3, 24)).selectExpr(
        *READING_KEY,
        "temperature",
        *LAGS,
        "round(temperature - lag_1, 6) as diff_1",
        "round(temperature - 2 * lag_1 + lag_2, 6) as diff_2",
    )


def temperature_running_median(
    spark: SparkSession, data_dir: str, width: int = 9
) -> DataFrame:
    """Remove spikes from each location's series with a centred rolling median."""
    chunk_id = floor(to_minutes("reading_time") / CHUNK_MINUTES)
    return with_rolling_median(
        get_latest_readings(spark, data_dir),
        "temperature",
        width,
        ["reading_time"],
        LOCATION,
        chunk=chunk_id,
    )


def temperature_gap_fill(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-02-01 00:00",
    last: str = "2024-03-31 23:00",
) -> DataFrame:
    """Resample each location's series to hourly frequency, filling gaps by linear interpolation."""
    start, stop = np.array([first, last], "datetime64[m]").astype(int).tolist()
    readings = get_latest_readings(spark, data_dir).withColumn(
        "minute", to_minutes("reading_time")
    )
    chunk_id = floor(col("minute") / CHUNK_MINUTES)
    hourly = resample(
        readings,
        "minute",
        "temperature",
        range(start, stop + 1, 60),
        LOCATION,
        chunk_id,
    )
    result = hourly.withColumns(
        {
            "reading_time": from_minutes("minute"),
            "temperature": F.round("temperature", 9),
        }
    )
    return result.select(*READING_KEY, "temperature", "observed")


def temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    test_from: str = "2024-03-01 00:00",
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression on lagged temperatures per location, and evaluate it from ``test_from`` onwards."""
    is_test = col("reading_time") >= lit(test_from).cast("timestamp_ntz")
    lagged = _with_lags(get_latest_readings(spark, data_dir), (1, 3, 24)).dropna(
        subset=LAGS
    )
    dataset = checkpoint(
        lagged.select(*LOCATION, *LAGS, "temperature", is_test.alias("is_test"))
    )
    models = fit_ridge_by_group(
        dataset.where("not is_test"), "temperature", LAGS, LOCATION, penalty
    ).selectExpr(
        *LOCATION,
        "n as n_train",
        "intercept",
        "slopes[0] as slope_1",
        "slopes[1] as slope_3",
        "slopes[2] as slope_24",
    )
    forecast = expr("intercept + slope_1 * lag_1 + slope_3 * lag_3 + slope_24 * lag_24")
    test_target = when(col("is_test"), col("temperature"))
    return summarize(
        inner_join(dataset, checkpoint(models), LOCATION),
        models.columns,
        n_test=count(test_target),
        test_rmse=sqrt(mean_squared_error(test_target, forecast)),
        naive_rmse=sqrt(mean_squared_error(test_target, "lag_1")),
    )
