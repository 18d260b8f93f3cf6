"""Column expressions for wall-clock timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``date_format`` and datetime literals use the session time zone and shift
timestamps that fall in a daylight-saving gap. These helpers are independent of the time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from barolake.functions.numbers import floor_div

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}\z"


def time_literal(value: date | None) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd H:mm``, returning null for other formats and invalid timestamps."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_date(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return to_date(timestamp).cast("string")


def to_date(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return timestamp.cast("date")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return add_hours(to_date(timestamp).cast("timestamp_ntz"), F.hour(timestamp))


def add_hours(timestamp: Column, n_hours: Column) -> Column:
    """Add ``n_hours`` to a timestamp."""
    return timestamp + F.lit(HOUR) * n_hours


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of :func:`to_epoch_micros`."""
    return duration // MICROSECOND


def to_epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00, for numeric range frames and time grids."""
    return F.call_function(
        "div", timestamp - time_literal(date(1970, 1, 1)), F.lit(MICROSECOND)
    )


def floor_div_interval(interval: Column, unit: timedelta) -> Column:
    """Divide a day-time interval by ``unit``, rounding toward negative infinity."""
    return floor_div(
        F.call_function("div", interval, F.lit(MICROSECOND)), duration_to_micros(unit)
    )


def count_clock_hours(start: Column, end: Column) -> Column:
    """Count the hour boundaries from ``start`` to ``end`` inclusive; return 0 if either is null."""
    hour_micros = duration_to_micros(HOUR)
    return F.greatest(
        floor_div(to_epoch_micros(end), hour_micros)
        - floor_div(to_epoch_micros(start) - 1, hour_micros),
        F.lit(0),
    )
