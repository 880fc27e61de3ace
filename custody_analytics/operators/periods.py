"""Reporting periods and snapshot selection.

Revenue reports open their period at a lower bound only (billing months after the report date still
count); history reports close it at the report date. ``as_of`` may be a date, ISO text or a date column
such as a scalar subquery.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custody_analytics.functions.dates import as_date
from custody_analytics.functions.documents import with_computed

_MONTHS = {"3m": 3, "6m": 6, "12m": 12}


@dataclass(frozen=True)
class Period:
    """A named period (``3m``, ``6m``, ``12m``, ``ytd``, ``all``) or a custom range."""

    name: str = "12m"
    start: dt.date | str | None = None
    end: dt.date | str | None = None

    @classmethod
    def parse(cls, name: str | None, start=None, end=None) -> "Period":
        """Unknown names, and ``custom`` without a start, fall back to twelve months."""
        key = (name or "12m").lower()
        if key == "custom" and start is not None:
            return cls("custom", start, end)
        if key in _MONTHS or key in ("ytd", "all"):
            return cls(key)
        return cls("12m")

    def bounds(self, as_of, style: str = "revenue") -> tuple[Column, Column | None]:
        """Inclusive (lower, upper) date bounds; upper is None when the period is open-ended.

        ``style='revenue'`` leaves presets unbounded above and starts ``all`` in 2000;
        ``style='history'`` stops at ``as_of`` and starts ``all`` in 2010.
        """
        a = as_date(as_of)
        if self.name == "custom":
            hi = as_date(self.end) if self.end is not None else a
            return as_date(self.start), hi
        if self.name in _MONTHS:
            lo = F.add_months(a, -_MONTHS[self.name])
        elif self.name == "ytd":
            lo = F.trunc(a, "year")
        else:
            lo = as_date("2000-01-01" if style == "revenue" else "2010-01-01")
        return lo, (a if style == "history" else None)


def filter_period(df: DataFrame, date_col: str, period: Period | str, as_of, style: str = "revenue") -> DataFrame:
    """Keep rows whose ``date_col`` lies in the period (bounds inclusive)."""
    p = period if isinstance(period, Period) else Period.parse(period)
    lo, hi = p.bounds(as_of, style)
    cond = F.col(date_col) >= lo
    if hi is not None:
        cond = cond & (F.col(date_col) <= hi)
    return df.where(cond)


def latest_date(df: DataFrame, date_col: str) -> Column:
    """The table-wide greatest ``date_col`` as a scalar subquery column (evaluated once, prunes scans)."""
    return df.agg(F.max(date_col)).scalar()


def latest_snapshot(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Rows on the table-wide greatest date, chosen before any other filter."""
    return df.where(F.col(date_col) == latest_date(df, date_col))


def prior_snapshot_date(df: DataFrame, lag_days: int, date_col: str = "snapshot_date") -> Column:
    """Greatest stored date on or before (latest date − ``lag_days``); null when history is too short."""
    latest = latest_date(df, date_col)
    return df.where(F.col(date_col) <= F.date_sub(latest, lag_days)).agg(F.max(date_col)).scalar()


def snapshot_as_of(df: DataFrame, lag_days: int, date_col: str = "snapshot_date") -> DataFrame:
    """Rows on the one stored date nearest below latest − ``lag_days``, for all accounts alike."""
    return df.where(F.col(date_col) == prior_snapshot_date(df, lag_days, date_col))


def with_nearest_date(df: DataFrame, out: str, dates: DataFrame, date_col: str, which: str) -> DataFrame:
    """Add ``out``: the greatest date of another table for which the SQL condition ``which`` holds; ``d`` names the date.

    The other table's distinct dates (one for each stored day or month) travel as one array.
    """
    all_dates = dates.agg(F.collect_set(date_col)).scalar()
    return with_computed(df.withColumn("_dates", all_dates), out, F.expr(f"array_max(filter(_dates, d -> {which}))")).drop("_dates")
