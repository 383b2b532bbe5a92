"""Date and time helpers. Timestamps are stored as naive UTC; the session time zone is not used."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import datediff, lit, to_date, trunc

# Default reporting time. Jobs never read the wall clock, so runs are reproducible.
AS_OF = datetime(2025, 7, 1)

# Spark's default JSON timestamp format would drop the microseconds.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, which Spark can push down to a Parquet scan."""
    if timestamp.utcoffset():
        raise ValueError(f"Give times in UTC, not as {timestamp}")
    return lit(timestamp.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def subtract_days(timestamp: datetime, days: int) -> datetime:
    """Subtract whole days from ``timestamp``, clamping the date at ``date.min``."""
    return timestamp - timedelta(days=min(days, (timestamp.date() - date.min).days))


def start_of_day(timestamp: datetime) -> datetime:
    """Truncate ``timestamp`` to midnight, the cutoff for jobs that process whole days."""
    return timestamp.replace(hour=0, minute=0, second=0, microsecond=0)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``."""
    return datediff(to_date(end), to_date(start))


def days_since(start_date: date, timestamp: Column | str) -> Column:
    """Return the day index of ``timestamp``, where ``start_date`` is day 0."""
    return days_between(lit(start_date), timestamp)


def age_in_days(timestamp: Column | str, as_of: datetime) -> Column:
    return days_between(timestamp, lit(as_of.date()))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")
