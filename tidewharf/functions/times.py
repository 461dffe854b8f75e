"""Helpers for timezone-naive UTC timestamps. None of them depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def as_utc(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a `timestamp_ntz` in UTC."""
    return timestamp_literal(EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(
        timestamp
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(20,6)")


def day_of(timestamp: Column | str) -> Column:
    return (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def hour_start(timestamp: Column | str) -> Column:
    return day_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
