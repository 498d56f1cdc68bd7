"""Timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from plaudit.functions.numbers import floor_div

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    epoch_days = floor_div(unix_seconds(timestamp), SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def window_start(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains the timestamp."""
    return timestamp_seconds(
        floor_div(unix_seconds(timestamp), window_seconds) * window_seconds
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds elapsed from ``start`` to ``end``, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), 1000)
