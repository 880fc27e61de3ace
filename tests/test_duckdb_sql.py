"""Each query equals its DuckDB SQL (expected results) on the sample tables: same columns, same rows."""

from __future__ import annotations

import importlib
from pathlib import Path

import pytest

from tests.compare import duckdb_rows, multiset

SQL_DIR = Path(__file__).resolve().parents[1] / "custody_analytics" / "plans" / "sql"
PLAN_MODULES = ["attribution", "book", "holdings", "totals", "revenue", "history", "alerts", "priorities", "loads", "records"]


def plan_function(name: str):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"custody_analytics.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("period,where", [
    ("ytd", "reference_date >= DATE '2025-01-01'"),
    ("all", "reference_date >= DATE '2000-01-01'"),
    ("3m", "reference_date >= DATE '2025-08-28'"),
])
def test_revenue_periods(spark, data_dir, period, where):
    from custody_analytics.plans import revenue

    root = data_dir / "sf0.01"
    df = revenue.revenue_by_category(spark, str(root), period=period, as_of="2025-11-28")
    sql = f"""SELECT coalesce(payout_category, 'Outros') AS payout_category,
                     CAST(round(sum(gross_commission), 2) AS DECIMAL(38,2)) AS gross_commission,
                     CAST(round(sum(net_commission), 2) AS DECIMAL(38,2)) AS net_commission,
                     CAST(round(sum(net_payout), 2) AS DECIMAL(38,2)) AS net_payout
              FROM revenue WHERE {where} GROUP BY 1"""
    cols, expected = duckdb_rows(root, sql)
    assert df.columns == cols and multiset(df.collect()) == multiset(expected)


def test_custom_period_is_closed(spark, data_dir):
    from custody_analytics.operators.periods import Period
    from custody_analytics.plans import revenue

    root = data_dir / "sf0.01"
    p = Period.parse("custom", "2025-03-01", "2025-05-31")
    df = revenue.revenue_kpis(spark, str(root), period=p)
    sql = """SELECT CAST(round(sum(gross_commission), 2) AS DECIMAL(38,2)) AS gross_commission,
                    CAST(round(sum(net_commission), 2) AS DECIMAL(38,2)) AS net_commission,
                    CAST(round(sum(net_payout), 2) AS DECIMAL(38,2)) AS net_payout,
                    CAST(round(sum(net_commission) - sum(net_payout), 2) AS DECIMAL(38,2)) AS office_revenue
             FROM revenue WHERE reference_date BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'"""
    cols, expected = duckdb_rows(root, sql)
    assert multiset(df.collect()) == multiset(expected)
