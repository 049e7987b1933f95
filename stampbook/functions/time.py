"""Arithmetic on ``timestamp_ntz`` values that is independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ORIGIN = "timestamp_ntz'0001-01-01 00:00:00'"


def to_ticks(timestamp: Column | str, unit: timedelta = MICROSECOND) -> Column:
    """Return the number of whole units since 0001-01-01, an origin that keeps the result non-negative.

    ``timestampdiff`` is unsuitable here: it converts through the session time zone, which shifts timestamps
    in a daylight-saving gap by an hour.
    """
    timestamp_column = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.call_function("div", timestamp_column - F.expr(_ORIGIN), F.lit(unit))


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.col(timestamp) - F.lit(MICROSECOND) * (
        to_ticks(timestamp) % (HOUR // MICROSECOND)
    )


def count_boundaries_crossed(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    """Count the unit boundaries between two timestamps, e.g. 00:59:59 to 01:00:01 crosses one hour boundary."""
    return to_ticks(end, unit) - to_ticks(start, unit)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
