"""Small hand-built tables for edge-case tests. All names and values are invented."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from custody_analytics import schemas

D = dt.date


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def positions(spark, rows: list[dict]):
    """Rows as dicts with any subset of position columns; money given as numbers."""
    cols = schemas.POSITION_COLUMNS
    out = []
    for r in rows:
        r = dict(r)
        for m in ("gross_value", "income_tax", "iof_tax", "net_value"):
            r[m] = money(r.get(m, 0))
        out.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(out, schemas.POSITIONS)


def revenue(spark, rows: list[dict]):
    cols = schemas.column_names(schemas.REVENUE)
    out = []
    for r in rows:
        r = dict(r)
        for m in ("gross_revenue", "net_revenue", "gross_commission", "net_commission", "payout_rate", "net_payout"):
            r[m] = money(r.get(m))
        out.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(out, schemas.REVENUE)


def table(spark, ddl: str, rows: list[dict]):
    cols = schemas.column_names(ddl)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], ddl)
