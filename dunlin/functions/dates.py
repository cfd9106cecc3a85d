"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def months_crossed(start: Column | str, end: Column | str) -> Column:
    """Number of month boundaries between two dates (31 Jan to 1 Feb is 1)."""
    a = F.col(start) if isinstance(start, str) else start
    b = F.col(end) if isinstance(end, str) else end
    return (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)


def to_local(ts: Column | str, offset_minutes: int) -> Column:
    """Shift a UTC wall-clock timestamp to local wall-clock time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MINUTE", F.lit(offset_minutes), c)
