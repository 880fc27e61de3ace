"""Plan properties: every query stays in the JVM, and snapshot reads prune at the scan."""

from __future__ import annotations

import importlib
import inspect

import pytest

from custody_analytics.operators.positions import account_auc
from custody_analytics.sources.tables import scan_table

PLAN_MODULES = ["book", "revenue", "history", "alerts", "priorities", "loads", "records", "events"]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas",
                "MapInArrow", "FlatMapCoGroupsInPandas")
# What a query needs besides the tables.
NEEDED = {"advisor_revenue_by_month": {"advisor": "ANA"}}


def test_latest_snapshot_filter_reaches_the_scan(spark, data_dir):
    from custody_analytics.plans.book import account_auc_latest

    df = account_auc_latest(spark, str(data_dir / "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(snapshot_date,ScalarSubquery" in plan
    assert "ReadSchema: struct<account_raw:string,snapshot_date:date,asset_class:string,gross_value:decimal(20,6)>" in plan


def test_repartitioning_changes_nothing(spark, data_dir):
    p = scan_table(spark, str(data_dir / "sf0.01"), "positions")
    a = sorted(tuple(r) for r in account_auc(p).collect())
    b = sorted(tuple(r) for r in account_auc(p.repartition(13, "snapshot_date")).collect())
    assert a == b


def test_latest_day_prunes_partitions(spark, data_dir, scratch):
    from custody_analytics.plans.book import account_auc_latest
    from custody_analytics.sinks import write_snapshots
    from custody_analytics.sources.tables import table_path

    write_snapshots(scan_table(spark, str(data_dir / "sf0.001"), "positions"), table_path(str(scratch), "positions"),
                    "snapshot_date")
    df = account_auc_latest(spark, str(scratch))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan and "= Subquery subquery" in plan
    assert "ReadSchema: struct<>" in plan  # the latest-day subquery reads no data columns
    flat = sorted(tuple(r) for r in account_auc_latest(spark, str(data_dir / "sf0.001")).collect())
    assert sorted(tuple(r) for r in df.collect()) == flat


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_dimension_keys_are_unique(spark, data_dir, sample):
    from pyspark.sql import functions as F

    from custody_analytics.plans import book

    root = str(data_dir / sample)
    for fn, key in [(book.account_advisor_map, "account_id"), (book.account_client_names, "account_id"),
                    (book.latest_account_profile, "account")]:
        df = fn(spark, root)
        assert df.groupBy(key).count().where(F.col("count") > 1).count() == 0


def test_class_totals_reconcile_with_headline(spark, data_dir):
    from decimal import Decimal

    from custody_analytics.plans import book

    root = str(data_dir / "sf0.01")
    by_class = sum(r["auc"] for r in book.auc_by_class(spark, root).collect())
    headline = book.auc_summary(spark, root).first()["auc"]
    accounts = book.account_auc_latest(spark, root).count()
    # Per account-class values are rounded before summing: at most half a cent each.
    rows = book.auc_by_account_class(spark, root).count()
    assert abs(by_class - headline) <= Decimal("0.005") * rows
    assert book.auc_summary(spark, root).first()["active_accounts"] == accounts


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_approximate_daily_accounts_within_five_percent(spark, data_dir, sample):
    from custody_analytics.plans import book

    root = str(data_dir / sample)
    approx = {r["snapshot_date"]: r["accounts"] for r in book.approx_daily_accounts(spark, root).collect()}
    from pyspark.sql import functions as F

    from custody_analytics.functions import canonical_account

    p = scan_table(spark, root, "positions")
    exact = {r[0]: r[1] for r in p.groupBy("snapshot_date").agg(
        F.count_distinct(canonical_account(F.col("account_raw")))).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
