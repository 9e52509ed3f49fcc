"""Arithmetic on timezone-naive timestamps (timestamp_ntz), which the library treats as UTC.

`date_trunc` and `date_format` convert through the session time zone and shift timestamps that fall
in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    datediff,
    dayofmonth,
    hour,
    last_day,
    lit,
    make_timestamp_ntz,
    minute,
    month,
    second,
    substring_index,
    unix_micros,
    when,
    window,
    year,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

_EPOCH = "1970-01-01"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime | str) -> Column:
    """Create a timestamp_ntz literal, converting timezone-aware datetimes to UTC."""
    if isinstance(timestamp, datetime) and timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC)
    return lit(str(timestamp)).cast("timestamp_ntz")


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{duration // MILLISECOND} milliseconds"


def count_whole_units(duration: Column, unit: timedelta) -> Column:
    """Return the number of whole units in a duration, truncated towards zero."""
    return call_function("div", duration, lit(unit))


def period_start(timestamp: Column | str, window_duration: timedelta) -> Column:
    """Return the start of a timestamp's window. Durations that evenly divide a day align to midnight.

    This is a tumbling window, so Spark allows only one per `select` or `groupBy` and drops
    rows with a null timestamp.
    """
    return window(timestamp, format_interval(window_duration))["start"]


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the hour, aliased as `hour_start`; see `period_start`."""
    return period_start(timestamp, HOUR).alias("hour_start")


def truncate_to_second(timestamp: Column) -> Column:
    """Drop the fractional seconds from a timestamp."""
    extractors = (year, month, dayofmonth, hour, minute, second)
    return make_timestamp_ntz(*[extract(timestamp) for extract in extractors])


def from_millis(millis: Column) -> Column:
    """Convert Unix epoch milliseconds to timestamp_ntz."""
    return time_literal(_EPOCH) + lit(MILLISECOND) * millis


def from_micros(micros: Column) -> Column:
    """Convert Unix epoch microseconds to timestamp_ntz."""
    return time_literal(_EPOCH) + lit(MICROSECOND) * micros


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware Spark timestamp to timestamp_ntz in UTC."""
    return from_micros(unix_micros(timestamp))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM:SS."""
    return substring_index(timestamp.cast("string"), ".", 1)


def format_timestamp_minutes(timestamp: Column) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM."""
    return substring_index(timestamp.cast("string"), ":", 2)


def in_date_range(
    timestamp: Column, start_date: date | None, end_date: date | None
) -> Column:
    """Return whether a timestamp or date is within a date range. Both bounds are optional and inclusive.

    Catalyst rewrites the casts as a range predicate on the column itself and pushes it down to the scan.
    """
    condition = timestamp.isNotNull()
    if start_date:
        condition &= timestamp.cast("date") >= start_date
    if end_date:
        condition &= timestamp.cast("date") <= end_date
    return condition


def days_until_excluding_months(due_date: Column, today: date) -> Column:
    """Return the number of days from today to a due date after subtracting whole months.

    A date one month and three days ahead returns 3; past dates return negative values.
    """
    months = (year(due_date) - today.year) * 12 + month(due_date) - today.month
    days = dayofmonth(due_date) - today.day
    return (
        when(
            (months > 0) & (days < 0),
            datediff(due_date, add_months(lit(today), months - 1)),
        )
        .when((months < 0) & (days > 0), days - dayofmonth(last_day(due_date)))
        .otherwise(days)
    )
