"""Date helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: Column | dt.date | str) -> Column:
    """A date literal, an ISO text or a column (for example a scalar subquery) as a date column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def month_label(month: Column) -> Column:
    """English three-letter month, slash, two-digit year: ``Jan/25``."""
    return F.date_format(month, "MMM/yy")


def lenient_date(text: Column) -> Column:
    """First ten characters read as ``yyyy-MM-dd``; anything else (empty, ``31/12/2026``) is null."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), head.try_cast("date"))


def weekday(date_col: Column) -> Column:
    """Day of week with Monday as 0."""
    return F.weekday(date_col)
