"""Parse raw responses into hourly readings, join them to cities, and compute their first principal component."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, inline_outer, isnull, lit, struct, when

from statloom.functions import all_of
from statloom.functions.dates import (
    format_datetime,
    from_minutes,
    parse_datetime,
    to_minutes,
)
from statloom.functions.numeric import is_finite, parse_double
from statloom.operators.aggregates import summarize
from statloom.operators.joins import Band, band_join
from statloom.plans import report_findings
from statloom.reduction.panel import compute_first_component
from statloom.session import checkpoint
from statloom.sources.json_series import flatten_series, parse_records
from statloom.sources.tables import create_literal_table, read_table, ensure_parallelism

RESPONSE_SCHEMA = "response_id bigint, fetched_at timestamp_ntz, body string"

# Read numbers as strings and cast them individually; otherwise one malformed element nulls out its whole array.
LOCATION_SCHEMA = """
    latitude: string, longitude: string, hourly: struct<time: array<string>, temperature_2m: array<string>>
"""

LOCATION = ("latitude", "longitude")
READING_KEY = (*LOCATION, "reading_time")

# The API snaps coordinates to its own grid, up to this many degrees from the requested city.
CITY_TOLERANCE = 0.2


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``locations`` column, which is null if the body is not a JSON array of locations."""
    return responses.withColumn("locations", parse_records("body", LOCATION_SCHEMA))


def flatten_readings(parsed_responses: DataFrame) -> DataFrame:
    """Return one row per valid reading in each response, including revisions and duplicates."""
    return _explode_responses(parsed_responses).where(_is_valid_reading())


def _explode_responses(parsed_responses: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode responses into one typed row per entry, valid or not, with at least one row per response."""
    metadata_columns = ("fetched_at", "response_id", *extra_columns)
    # With plain `inline`, Spark infers a filter on its input that parses each body two more times.
    locations = parsed_responses.select(*metadata_columns, inline_outer("locations"))
    raw_readings = flatten_series(
        locations.withColumns({name: parse_double(name) for name in LOCATION}),
        arrays={"reading_time": "hourly.time", "temperature": "hourly.temperature_2m"},
        scalars={name: name for name in (*metadata_columns, *LOCATION)},
        outer=True,
    )
    return raw_readings.withColumns(
        {
            "reading_time": parse_datetime("reading_time"),
            "temperature": parse_double("temperature"),
        }
    )


def _is_valid_reading() -> Column:
    return col("reading_time").isNotNull() & all_of(
        map(is_finite, (*LOCATION, "temperature"))
    )


def _read_parsed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_responses(
        ensure_parallelism(read_table(spark, data_dir, "weather_responses"))
    )


def _winners(readings: DataFrame, *extra_keys: str) -> DataFrame:
    latest_temperature = F.max(struct("fetched_at", "response_id", "temperature"))[
        "temperature"
    ]
    return summarize(
        readings, [*READING_KEY, *extra_keys], temperature=latest_temperature
    )


def get_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated ``(latitude, longitude, reading_time, temperature)`` readings, keeping the latest fetch."""
    return _winners(flatten_readings(_read_parsed_responses(spark, data_dir)))


def _join_nearby_cities(readings: DataFrame, cities: DataFrame, how: str) -> DataFrame:
    bands = {
        reading_col: Band(
            col(city_col) - CITY_TOLERANCE,
            col(city_col) + CITY_TOLERANCE,
            2 * CITY_TOLERANCE,
        )
        for reading_col, city_col in zip(LOCATION, ("lat", "lon"))
    }
    return band_join(readings, cities, bands, how).select(
        *READING_KEY, "city", "temperature"
    )


def weather_city_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten responses into hourly readings joined to all nearby cities, and report the malformed response count."""
    exploded = _explode_responses(
        _read_parsed_responses(spark, data_dir).withColumn(
            "unreadable", isnull("locations")
        ),
        "unreadable",
    )
    # Give each malformed response its own group, so one pass and one shuffle both count them and deduplicate readings.
    is_malformed = col("unreadable")
    filtered = exploded.where(_is_valid_reading() | is_malformed).withColumn(
        "culprit", when(is_malformed, col("response_id"))
    )
    deduplicated = checkpoint(_winners(filtered, "unreadable", "culprit"))
    report_findings(
        spark,
        output_dir,
        "unreadable_responses",
        deduplicated.where(is_malformed).count(),
    )
    return _join_nearby_cities(
        deduplicated.where(~is_malformed), read_table(spark, data_dir, "cities"), "left"
    )


def temperature_main_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first principal component of city temperatures: city loadings, scores over time and eigenvalue."""
    readings = _join_nearby_cities(
        get_latest_readings(spark, data_dir),
        read_table(spark, data_dir, "cities"),
        "inner",
    )
    with_minutes = readings.withColumn("minute", to_minutes("reading_time"))
    city_temperatures = summarize(
        with_minutes, ["city", "minute"], temperature=avg("temperature")
    )
    pc1 = compute_first_component(city_temperatures, "minute", "city", "temperature")
    return (
        create_literal_table(
            spark,
            [("eigenvalue", "pc1", pc1.eigenvalue)],
            "kind string, item string, value double",
        )
        .union(pc1.loadings.select(lit("loading"), "city", "loading"))
        .union(
            pc1.scores.select(
                lit("score"), format_datetime(from_minutes("minute")), "score"
            )
        )
    )
