"""Timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    unix_micros,
)

from tallyglass.functions import ColumnOrName, to_column
from tallyglass.functions.numbers import truncated_ratio

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def instant(moment: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are interpreted as UTC."""
    return lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def wall_time(moment: datetime) -> Column:
    """Return a `timestamp_ntz` literal for comparison with timezone-naive timestamps."""
    return lit(moment.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def within_last(time: ColumnOrName, lookback: timedelta, as_of: datetime) -> Column:
    """Check whether `time` is at or after `as_of - lookback`. Times after `as_of` also match."""
    return to_column(time) >= instant(as_of - lookback)


def shift_time(time: ColumnOrName, offset: timedelta) -> Column:
    """Add `offset` to a timestamp."""
    return timestamp_micros(unix_micros(time) + to_micros(offset))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return unix_micros(end) - unix_micros(start)


def floor_time(time: ColumnOrName, step: timedelta) -> Column:
    """Round `time` down to a multiple of `step` since the epoch."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, to_micros(step)))


def ceil_time(time: ColumnOrName, step: timedelta) -> Column:
    """Round `time` up to a multiple of `step` since the epoch."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(epoch_micros + pmod(-epoch_micros, to_micros(step)))


def utc_date(time: ColumnOrName) -> Column:
    """Return the calendar date in UTC."""
    epoch_days = truncated_ratio(unix_micros(floor_time(time, DAY)), to_micros(DAY))
    return date_add(lit(date(1970, 1, 1)), epoch_days.cast("int"))


def utc_hour(time: ColumnOrName) -> Column:
    """Return the hour of the day in UTC (0-23)."""
    return _extract_time_field(time, HOUR, DAY)


def clock_text(time: ColumnOrName) -> Column:
    """Format the UTC time of day as HH:MM:SS."""
    hours, minutes, seconds = (
        lpad(_extract_time_field(time, unit, period).cast("string"), 2, "0")
        for unit, period in ((HOUR, DAY), (MINUTE, HOUR), (SECOND, MINUTE))
    )
    return concat(hours, lit(":"), minutes, lit(":"), seconds)


def _extract_time_field(
    time: ColumnOrName, unit: timedelta, period: timedelta
) -> Column:
    return truncated_ratio(
        pmod(unix_micros(time), to_micros(period)), to_micros(unit)
    ).cast("int")
