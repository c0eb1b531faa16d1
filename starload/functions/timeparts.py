"""Epoch-millisecond conversion and calendar parts, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch_ms_to_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds to a zone-less UTC timestamp, milliseconds kept.

    Adding to a zone-less epoch never consults the session time zone, unlike
    ``timestamp_millis(ts).cast('timestamp_ntz')``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MILLISECOND", c, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def calendar_parts(start_time: Column | str) -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and weekday (Monday 0 .. Sunday 6)."""
    c = F.col(start_time) if isinstance(start_time, str) else start_time
    return [
        F.hour(c).alias("hour"),
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        F.weekday(c).alias("weekday"),
    ]


def file_date(source_file: Column | str) -> Column:
    """The ``YYYY-MM-DD`` date at the start of the last path segment, or null."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    text = F.regexp_extract(c, r"(?:^|/)(\d{4}-\d{2}-\d{2})[^/]*$", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")
