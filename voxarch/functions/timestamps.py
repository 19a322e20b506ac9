"""Arithmetic on ``timestamp_ntz`` columns that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600


def from_epoch(seconds: int) -> Column:
    """Convert Unix epoch seconds to a constant timestamp that supports predicate pushdown."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.make_dt_interval(
        secs=F.lit(seconds)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal."""
    return (end - start).cast("decimal(20, 6)")


def period_index(timestamp: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the Unix epoch."""
    return F.floor((timestamp - from_epoch(0)).cast("long") / period_seconds)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
