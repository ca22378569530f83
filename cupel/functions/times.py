"""Time arithmetic for timezone-naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    when,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
_MAX_EPOCH_SECONDS = 253_402_300_799


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Naive datetimes are assumed to be UTC."""
    if value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return timestamp_literal(datetime(1970, 1, 1))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference in seconds, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(_epoch(), timestamp)


def is_valid_epoch(seconds: Column) -> Column:
    """Check that epoch seconds fall in the years 1970 to 9999, to reject millisecond timestamps."""
    return seconds.between(0, _MAX_EPOCH_SECONDS)


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date; null outside the years 1970 to 9999."""
    days = (seconds / SECONDS_PER_DAY).cast("int")
    return when(is_valid_epoch(seconds), date_from_unix_date(days))


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to the timezone-aware type that watermarks require."""
    return timestamp_seconds(epoch_seconds(timestamp))


def from_instant(instant: Column) -> Column:
    return timestamp_add("MICROSECOND", unix_micros(instant), _epoch())
