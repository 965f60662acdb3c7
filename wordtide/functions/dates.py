"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

# Durations in microseconds, the unit of Spark timestamps.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_to(micros: Column, interval_micros: int) -> Column:
    """Round epoch microseconds down to a multiple of ``interval_micros``."""
    return micros - pmod(micros, lit(interval_micros))


def period_start(timestamp: Column | str, interval_micros: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned interval."""
    return timestamp_micros(floor_to(unix_micros(timestamp), interval_micros))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (MICROS_PER_DAY // MICROS_PER_SECOND)).cast(
            "int"
        )
    )


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")
