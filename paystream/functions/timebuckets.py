"""UTC-aligned time buckets computed from epoch microseconds.

Bucketing by epoch arithmetic is independent of the session time zone, so an
hour or a day is always a UTC hour or day, and it stays a plain projection
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long UTC bucket holding ``ts``."""
    width = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    # floor division keeps instants before 1970 in the right bucket
    return F.timestamp_micros(F.floor(micros / F.lit(width)).cast("long") * F.lit(width))


def shift(ts: Column, seconds: int) -> Column:
    """``ts`` moved by a whole number of seconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * MICROS_PER_SECOND))


def hour_start(ts: Column) -> Column:
    return bucket_start(ts, HOUR)


def day_start(ts: Column) -> Column:
    return bucket_start(ts, DAY)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, microseconds kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of the UTC day, 0-23, whatever the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(HOUR)), F.lit(24)).cast("int")
