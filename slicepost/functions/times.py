"""Date and timestamp conversion and formatting, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    lit,
    month,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_date,
    unix_seconds,
    weekday,
    year,
)

from slicepost.functions.sql import Sql

SECONDS_PER_DAY = 86_400

_LONG_DATE_FORMAT = "MMMM dd, yyyy"


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def start_of_day(date: Column) -> Column:
    """Return midnight UTC on ``date``. Unlike ``utc_date``, filtering on it allows pruning."""
    return timestamp_seconds(unix_date(date).cast("long") * SECONDS_PER_DAY)


def local_date(timestamp: Column | str, time_zone: str) -> Column:
    return utc_date(from_utc_timestamp(timestamp, time_zone))


def truncate_to_seconds(timestamp: Column | str) -> Column:
    return timestamp_seconds(unix_seconds(timestamp))


def iso_text(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC, truncated to seconds: ``2025-03-31T05:17:52``."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("SECOND", unix_seconds(timestamp), epoch)
    return translate(utc_ntz.cast("string"), " ", "T")


def format_long_date(timestamp: Column | str) -> Column:
    """The UTC date as a report's heading shows it: ``April 01, 2025``."""
    return date_format(utc_date(timestamp), _LONG_DATE_FORMAT)


def format_heading_date(run_time: datetime) -> Sql:
    """Like ``format_long_date``, but for a datetime known at planning time."""
    return (
        f"date_format(DATE '{run_time.astimezone(UTC).date()}', '{_LONG_DATE_FORMAT}')"
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return date_sub(date, weekday(date))


def to_month_index(date: Column | str) -> Column:
    """Return an index that increases by one each calendar month."""
    return year(date) * 12 + month(date)
