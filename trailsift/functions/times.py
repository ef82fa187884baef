"""Timestamp parsing and UTC arithmetic, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark validates dates but accepts many formats; each of these patterns enforces a single format.
_COURSE_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[+-]\d\d:\d\d\z"
_LOG_TIME_PATTERN = (
    r"\A[^\[]*+\[(\d\d/[A-Z][a-z]{2}/(?!0000)\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\]"
)


def course_time(text: Column) -> Column:
    """A time written like ``2014-03-07 15:43:19+00:00``; null for anything else."""
    return F.when(text.rlike(_COURSE_TIME_PATTERN), text.try_cast("timestamp"))


def log_time(line: Column) -> Column:
    """Parse the first bracketed field, e.g. ``[05/Apr/2015:09:30:00 +0200]``; null if invalid."""
    return F.try_to_timestamp(
        F.regexp_extract(line, _LOG_TIME_PATTERN, 1), F.lit("dd/MMM/yyyy:HH:mm:ss xx")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def time_slot(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the index of the tumbling window containing ``timestamp``, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / window_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_slot(timestamp, 86_400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(time_slot(timestamp, 3_600) * 3_600)
