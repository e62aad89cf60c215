"""UTC periods, computed from the epoch so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)

# Durations in seconds.
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

MICROS_PER_SECOND = 1_000_000


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and a timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def period_start(period: int, period_seconds: int) -> Column:
    """Return the start timestamp of a period, given its ``period_number``."""
    return timestamp_seconds(lit(period * period_seconds))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(period_number(timestamp, HOUR) * HOUR)


def utc_day(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC date."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))
