"""Helpers for capture timestamps, which are local wall-clock times with no time zone conversion."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The only accepted format is yyyy-MM-dd HH:mm:ss.
TIME_OF_DAY_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
TIMESTAMP_PATTERN = (
    rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} {TIME_OF_DAY_PATTERN}\z"
)

SECONDS_PER_HOUR = 3600


def strict_timestamp(text: Column) -> Column:
    """Parse text as `timestamp_ntz`; null unless it is exactly a valid `yyyy-MM-dd HH:mm:ss`."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def restamp_created_at(created_at: Column, time_of_day: Column) -> Column:
    """Combine the record's date and the snapshot's time into a string; null if either is invalid.

    This gives all records in a snapshot the same time of day, however long the crawl took.
    """
    created_at = created_at.cast("string")
    is_valid = strict_timestamp(created_at).isNotNull() & time_of_day.rlike(
        rf"\A{TIME_OF_DAY_PATTERN}\z"
    )
    return F.when(is_valid, F.concat(F.substring(created_at, 1, 11), time_of_day))


def timestamp_ntz_literal(timestamp: dt.datetime | str) -> Column:
    """Create a `timestamp_ntz` literal. A plain literal would use the session time zone."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole wall-clock seconds. Unlike `timestamp_diff`, ignores the session time zone."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(timestamp_ntz_literal("1970-01-01"), timestamp)
