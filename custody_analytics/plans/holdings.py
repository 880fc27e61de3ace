"""What accounts bought and sold, what clients moved in and out, and what to trade to match a model portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custody_analytics.operators import holdings, rebalancing
from custody_analytics.operators.periods import latest_snapshot
from custody_analytics.plans.context import ReportContext
from custody_analytics.plans.loads import model_allocations_load


def holding_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each account opened, closed, bought and sold between its stored days."""
    return holdings.holding_changes(ReportContext(spark, root).tables.positions)


def net_new_money(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each advisor's monthly change in assets, split into client money and price movement."""
    ctx = ReportContext(spark, root, as_of)
    return holdings.net_new_money(ctx.tables.positions, ctx.advisors)


def model_rebalancing(spark: SparkSession, root: str) -> DataFrame:
    """What each account trades to match the recommended portfolio closest to its stocks."""
    allocations = latest_snapshot(model_allocations_load(spark, root), "extracted_on")
    return rebalancing.model_rebalancing(ReportContext(spark, root).tables.positions, allocations)
