"""Expressions for periods: half-open intervals ``[start_time, end_time)``.

Timestamps are local and have no time zone. They are never converted to instants here, so every
day has 24 hours regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL predicate: both timestamps are non-null and the end is after the start.
IS_VALID_PERIOD = "end_time > start_time"
# SQL expression for the inclusive end of a period.
LAST_INSTANT = "end_time - INTERVAL 1 MICROSECOND"


def length() -> Column:
    return F.expr("end_time - start_time")


def exact_seconds(duration: Column) -> Column:
    """Convert to fractional seconds, which, unlike intervals, can be summed without overflow."""
    return duration.cast("decimal(18,6)")


def whole_seconds(duration: Column) -> Column:
    """Truncate a duration or a number of seconds to whole seconds."""
    return duration.cast("bigint")


def month_start(timestamp: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.expr(f"trunc(CAST({timestamp} AS date), 'month')")


def to_time_units(timestamp: str, unit: str) -> Column:
    """Return the time elapsed since 0001-01-01 as a whole number of a SQL interval ``unit``."""
    return F.expr(
        f"({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL 1 {unit}"
    )
