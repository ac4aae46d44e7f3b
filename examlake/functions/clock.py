"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, hour, timestamp_add

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def from_epoch_millis(millis: Column) -> Column:
    return timestamp_add("MILLISECOND", millis, _epoch())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20, 6)")


def epoch_seconds(timestamp: Column) -> Column:
    return floor(seconds_between(_epoch(), timestamp)).cast("bigint")


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
