"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    struct,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    to_csv,
    unix_micros,
    unix_millis,
    when,
)

from emberlog.functions import ColumnOrName, as_column, floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Epoch millisecond bounds for the years 1000 to 9999, the range relational databases can store.
_FIRST_CALENDAR_MILLI = -30_610_224_000_000
_LAST_CALENDAR_MILLI = 253_402_300_799_999


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(time: ColumnOrName, window_size: timedelta) -> Column:
    """Return the index of the epoch-aligned window of `window_size` that contains `time`."""
    return floor_div(unix_micros(time), to_micros(window_size))


def floor_time(time: ColumnOrName, window_size: timedelta) -> Column:
    """Return the start of the epoch-aligned window of `window_size` that contains `time`."""
    return timestamp_micros(period_index(time, window_size) * to_micros(window_size))


def shift_time(time: ColumnOrName, duration: timedelta) -> Column:
    """Add exactly `duration` to a timestamp. Unlike interval addition, this ignores daylight saving time."""
    return timestamp_micros(unix_micros(time) + to_micros(duration))


def whole_units_between(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta
) -> Column:
    """Return the elapsed time from `start` to `end` in multiples of `unit`, rounded down."""
    return floor_div(unix_micros(end) - unix_micros(start), to_micros(unit))


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(time, DAY).cast("int"))


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_utc_ntz(time: ColumnOrName) -> Column:
    """Convert a timestamp to a `timestamp_ntz` holding its UTC wall-clock time."""
    return timestamp_add("MICROSECOND", unix_micros(time), _epoch_ntz())


def ntz_to_micros(time_ntz: ColumnOrName) -> Column:
    """Convert a `timestamp_ntz` to epoch microseconds, treating it as UTC."""
    seconds = (
        (as_column(time_ntz) - _epoch_ntz())
        .cast("interval second")
        .cast("decimal(19,6)")
    )
    return (seconds * to_micros(SECOND)).cast("bigint")


def in_calendar(time: ColumnOrName) -> Column:
    """Return whether a timestamp falls within the years 1000 to 9999."""
    return unix_millis(time).between(_FIRST_CALENDAR_MILLI, _LAST_CALENDAR_MILLI)


def millis_to_timestamp(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1000 to 9999.

    The unit is never inferred, so epoch seconds passed by mistake produce a date in January 1970.
    """
    in_range = as_column(millis).between(_FIRST_CALENDAR_MILLI, _LAST_CALENDAR_MILLI)
    return timestamp_millis(when(in_range, as_column(millis)))


def format_epoch(
    millis: ColumnOrName, pattern: str = "yyyy-MM-dd HH:mm:ss.SSSS"
) -> Column:
    """Format epoch milliseconds as a UTC string; null outside the years 1000 to 9999."""
    # The CSV writer is Spark's only formatter that takes its time zone as an argument.
    time = millis_to_timestamp(millis)
    options = {"timeZone": "UTC", "timestampFormat": pattern, "sep": "\t"}
    return when(time.isNotNull(), to_csv(struct(time), options))
