"""Functions for timezone-naive timestamps, which are unaffected by the session time zone and daylight saving time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    day,
    lit,
    month,
    regexp_extract,
    regexp_replace,
    try_make_timestamp_ntz,
    upper,
    when,
    year,
)

from statloom.functions import ColumnOrName, as_column
from statloom.functions.text import trim

EPOCH = "1970-01-01"
ISO_MINUTE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}\z"
CLOCK_TIME_PATTERN = r"\A([0-9]{1,2}):([0-9]{2}) ?(AM|PM)?\z"


def parse_datetime(text: ColumnOrName) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm``, returning null for other formats and invalid dates."""
    text = as_column(text)
    return when(text.rlike(ISO_MINUTE_PATTERN), text.try_cast("timestamp_ntz"))


def format_datetime(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm``. Inverse of :func:`parse_datetime`."""
    return regexp_replace(
        as_column(timestamp).cast("string"), r"^(\S+) (\d\d:\d\d).*$", "$1T$2"
    )


def to_minutes(timestamp: ColumnOrName) -> Column:
    """Return whole minutes since the Unix epoch. Avoids ``timestampdiff``, which depends on the session time zone."""
    return (
        (as_column(timestamp) - lit(EPOCH).cast("timestamp_ntz"))
        .cast("interval minute")
        .cast("long")
    )


def from_minutes(minutes: ColumnOrName) -> Column:
    """Convert minutes since the Unix epoch to a timestamp. Inverse of :func:`to_minutes`."""
    return lit(EPOCH).cast("timestamp_ntz") + as_column(minutes).cast("interval minute")


def combine_date_time(date: ColumnOrName, time_of_day: ColumnOrName) -> Column:
    """Combine a date with a time string such as ``18:05`` or ``6:05pm``, returning null if the time is invalid."""
    text = upper(trim(time_of_day))
    hour, minute = (
        regexp_extract(text, CLOCK_TIME_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    am_pm = regexp_extract(text, CLOCK_TIME_PATTERN, 3)
    hour = when(am_pm == "", hour).when(
        hour.between(1, 12), hour % 12 + when(am_pm == "PM", 12).otherwise(0)
    )
    return try_make_timestamp_ntz(
        year(date), month(date), day(date), hour, minute, lit(0)
    )


def format_date(date: ColumnOrName, pattern: str = "EEEE, MMMM d, yyyy") -> Column:
    """Format a date or the date part of a timezone-naive timestamp, by default with weekday and month names."""
    return date_format(as_column(date).cast("date"), pattern)
