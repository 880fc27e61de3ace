"""Stock portfolios of accounts against the recommended ones: what to trade to match the closest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custody_analytics.functions.text import blank_to_null
from custody_analytics.operators.periods import latest_snapshot
from custody_analytics.operators.positions import with_account

STOCKS = "Ação"


def _by_ticker(rows: DataFrame, owner: str, amount: Column) -> DataFrame:
    """``owner, ticker, value``: amounts above 0 added up per ticker, in whichever case it is written."""
    named = rows.select(owner, F.upper(blank_to_null(F.col("ticker"))).alias("ticker"), amount.alias("value"))
    known = named.where(blank_to_null(F.col(owner)).isNotNull() & F.col("ticker").isNotNull())
    return known.groupBy(owner, "ticker").agg(F.sum("value").cast("double").alias("value")).where("value > 0")


def _with_total(values: DataFrame, owner: str) -> DataFrame:
    return values.join(values.groupBy(owner).agg(F.sum("value").alias("total")), owner)


def model_rebalancing(positions: DataFrame, allocations: DataFrame) -> DataFrame:
    """``account, portfolio, ticker, value, target, trade``: what each account buys (above 0) and sells.

    ``allocations`` holds the current model portfolios. An account is compared with the portfolio that its
    own shares overlap most, equal ones by name; accounts without any recommended stock are left out. Its
    target for a ticker is the portfolio's share of all its stocks, and 0 for tickers outside the portfolio.

    Holdings are added up per ticker before any join, so no account brings more rows than there are
    tickers. The models are a few rows for each portfolio; adaptive execution measures them and sends them
    to every task, or splits the tickers and portfolios that most accounts share.
    """
    held = _with_total(_by_ticker(with_account(latest_snapshot(positions).where(F.col("asset_class") == STOCKS)), "account", F.col("gross_value")), "account")
    models = _with_total(_by_ticker(allocations, "portfolio", F.col("weight")), "portfolio").select(
        "portfolio", "ticker", (F.col("value") / F.col("total")).alias("share"))
    overlap = F.round(F.sum(F.least(F.col("value") / F.col("total"), F.col("share"))), 9)
    closest = held.join(models, "ticker").groupBy("account", "total", "portfolio").agg(overlap.alias("overlap")).where("overlap > 0").groupBy(
        "account", "total").agg(F.min(F.struct((-F.col("overlap")).alias("far"), "portfolio")).alias("model")).select(
        "account", "total", "model.portfolio")
    nothing = F.lit(0.0)
    targets = closest.join(models, "portfolio").select(
        "account", "portfolio", "ticker", nothing.alias("value"), (F.col("total") * F.col("share")).alias("target"))
    values = held.join(closest.drop("total"), "account").select("account", "portfolio", "ticker", "value", nothing.alias("target"))
    both = targets.unionByName(values).groupBy("account", "portfolio", "ticker").agg(F.sum("value").alias("value"), F.sum("target").alias("target"))
    return both.select("account", "portfolio", "ticker", F.round("value", 6).alias("value"), F.round("target", 6).alias("target"),
                       F.round(F.col("target") - F.col("value"), 6).alias("trade"))
