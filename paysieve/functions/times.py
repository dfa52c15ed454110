"""Arithmetic on timezone-naive timestamps.

`timestamp_diff`, `date_trunc` and `unix_timestamp` use the session time zone, which distorts
results around DST transitions. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, timestamp_add, to_date

from paysieve.schemas import TIME

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def time_literal(value: date | None) -> Column:
    """Convert a date or naive datetime to a timezone-naive timestamp literal."""
    return lit(value and value.isoformat()).cast(TIME)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def epoch_seconds(time: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return seconds_between(time_literal(date(1970, 1, 1)), time)


def add_seconds(time: Column, seconds: Column | int) -> Column:
    """Add a positive or negative number of seconds to `time`."""
    return timestamp_add("SECOND", lit(seconds), time)


def hour_start(time: Column) -> Column:
    """Truncate `time` to the hour."""
    return add_seconds(to_date(time).cast(TIME), hour(time) * HOUR)
