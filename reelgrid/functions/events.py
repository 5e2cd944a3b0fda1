"""Event time: epoch seconds to TIMESTAMP, and calendar parts read in UTC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SECONDS_PER_DAY = 86400


def event_time(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Turn an event-time column into a TIMESTAMP.

    Numbers are epoch seconds, strings are parsed leniently (bad text gives NULL),
    TIMESTAMP passes through and TIMESTAMP_NTZ is read as UTC wall-clock time.
    """
    c = F.col(col) if isinstance(col, str) else col
    if dtype is None or isinstance(dtype, T.NumericType):
        return F.timestamp_seconds(c)
    if isinstance(dtype, T.StringType):
        return F.try_to_timestamp(c)
    if isinstance(dtype, T.TimestampNTZType):
        # The distance between two wall-clock times does not depend on the session's time zone.
        return F.timestamp_seconds(F.lit(0)) + (c - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return c.cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone is."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_seconds(c) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def with_calendar(df: DataFrame, col: str = "timestamp", month: str = "month", year: str = "year") -> DataFrame:
    """Add the UTC calendar month (1 to 12) and year of an event-time column as INT."""
    d = utc_date(col)
    return df.withColumns({month: F.month(d), year: F.year(d)})

