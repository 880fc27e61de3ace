"""Changes of holdings between an account's consecutive stored days.

An account may miss stored days, so each of its days is compared with the last day on which it appears.
A holding is what agrees in class, name, ticker, ISIN, side and maturity; its lots are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custody_analytics.functions.money import round_money
from custody_analytics.operators.positions import counts_toward_auc, with_account

HOLDING = ["asset_class", "name", "ticker", "isin", "side", "maturity_date"]
# Quantities closer than this are the same.
SAME_QUANTITY = 0.000001
PRECISE = "decimal(38,10)"


def account_days(positions: DataFrame) -> DataFrame:
    """``account, snapshot_date, prior_date, next_date``: every account's stored days and its own days around each."""
    days = with_account(positions.select("account_raw", "snapshot_date")).select("account", "snapshot_date").where(
        "account is not null and snapshot_date is not null").distinct()
    by_day = Window.partitionBy("account").orderBy("snapshot_date")
    return days.select("account", "snapshot_date", F.lag("snapshot_date").over(by_day).alias("prior_date"),
                       F.lead("snapshot_date").over(by_day).alias("next_date"))


def holding_days(positions: DataFrame) -> DataFrame:
    """Each holding on each of its days: quantity ``q``, value ``v``, its own day ``before`` (with ``q, v``) and day ``after``."""
    # All days of a holding meet in one task. Its lots are added up in the order that its days are compared in, so
    # holdings are shuffled and sorted once.
    lots = with_account(positions).where("snapshot_date is not null").select(
        "account", "snapshot_date", *HOLDING, "quantity", "gross_value").repartition("account", *HOLDING)
    same_day, by_day = Window.partitionBy("account", *HOLDING, "snapshot_date"), Window.partitionBy("account", *HOLDING).orderBy("snapshot_date")
    held = lots.select(
        "account", "snapshot_date", *HOLDING, F.sum(F.coalesce("quantity", F.lit(0.0))).over(same_day).alias("q"),
        F.sum("gross_value").over(same_day).cast("decimal(38,6)").alias("v"), F.lag("snapshot_date").over(by_day).alias("lot_before"))
    once = held.where(~F.col("lot_before").eqNullSafe(F.col("snapshot_date"))).drop("lot_before")
    return once.select("*", F.lag(F.struct("snapshot_date", "q", "v")).over(by_day).alias("before"), F.lead("snapshot_date").over(by_day).alias("after"))


def holding_steps(held: DataFrame, days: DataFrame) -> DataFrame:
    """Each holding on two consecutive ``days`` of its account: ``q0, v0`` before and ``q1, v1`` after.

    ``held`` has rows of ``holding_days``. ``was`` and ``is`` tell whether a holding was held; where it was not,
    quantity and value are 0. A row of ``days`` without ``prior_date`` or ``next_date`` has no comparison on that
    side. A holding's own days decide whether it was there the day before, so one sort gives both openings and closings.
    """
    zero, none = F.lit(0.0), F.lit(0).cast("decimal(38,6)")
    rows = held.join(days, ["account", "snapshot_date"])
    was = F.coalesce(F.col("before")["snapshot_date"] == F.col("prior_date"), F.lit(False))

    def step(day: str, prior: str, was, is_, q0, q1, v0, v1):
        return F.struct(F.col(day).alias("day"), F.col(prior).alias("prior"), was.alias("was"), is_.alias("is"),
                        q0.alias("q0"), q1.alias("q1"), v0.alias("v0"), v1.alias("v1"))

    came = step("snapshot_date", "prior_date", was, F.lit(True), F.when(was, F.col("before")["q"]).otherwise(zero), F.col("q"),
                F.when(was, F.col("before")["v"]).otherwise(none), F.col("v"))
    went = step("next_date", "snapshot_date", F.lit(True), F.lit(False), F.col("q"), zero, F.col("v"), none)
    gone = F.col("next_date").isNotNull() & ~F.col("after").eqNullSafe(F.col("next_date"))
    steps = F.array_compact(F.array(F.when(F.col("prior_date").isNotNull(), came), F.when(gone, went)))
    return rows.select("account", *HOLDING, F.inline(steps))


def holding_changes(positions: DataFrame) -> DataFrame:
    """What each account opened, closed or changed in quantity since the last day on which it appears.

    An account's first day and its disappearance give no rows.
    """
    days = account_days(positions)
    # Most holdings stay as they are. One that is found unchanged on the nearest days before and after on which any
    # account of its day appears has no step to report, so it need not be joined with its account's days.
    nearest = days.groupBy("snapshot_date").agg(  # one row for each stored day
        F.max("prior_date").alias("preceding"), F.min("next_date").alias("following"))
    stays = (F.col("before")["snapshot_date"] == F.col("preceding")) & (F.col("after") == F.col("following")) & (
        F.abs(F.col("q") - F.col("before")["q"]) <= SAME_QUANTITY)
    held = holding_days(positions).join(F.broadcast(nearest), "snapshot_date").where(~F.coalesce(stays, F.lit(False)))
    steps = holding_steps(held, days)
    change = F.when(~F.col("was"), "opened").when(~F.col("is"), "closed").when(F.abs(F.col("q1") - F.col("q0")) > SAME_QUANTITY, "changed")
    return steps.withColumn("change", change).where("change is not null").select(
        "account", F.col("day").alias("snapshot_date"), F.col("prior").alias("prior_date"), *HOLDING, "change",
        F.col("q0").alias("prior_quantity"), F.col("q1").alias("quantity"), round_money(F.col("v0")).alias("prior_value"),
        round_money(F.col("v1")).alias("value"))


def net_new_money(positions: DataFrame, advisors: DataFrame) -> DataFrame:
    """Per advisor and month, how much of the change in assets was moved by clients and how much by prices.

    A holding that stays is valued at its earlier quantity to find the price movement; the rest of its
    change, and whatever is opened or closed, is money moved. An account that appears after the table's first
    day brings all it holds, and one that disappears takes all away on the next stored day. The advisor is
    today's, from ``advisors`` (``account, advisor``).
    """
    counted = positions.where(counts_toward_auc())
    stored = counted.select("snapshot_date").distinct().select(
        "snapshot_date", F.lead("snapshot_date").over(Window.orderBy("snapshot_date")).alias("following"))  # one row for each stored day
    first = counted.agg(F.min("snapshot_date")).scalar()
    # A day before all others stands for the empty account that a later arrival starts from.
    arrived = F.when(F.col("snapshot_date") > first, F.date_sub(first, 1))
    days = account_days(counted).join(stored, "snapshot_date").select(
        "account", "snapshot_date", F.coalesce("prior_date", arrived).alias("prior_date"), F.coalesce("next_date", "following").alias("next_date"))
    steps = holding_steps(holding_days(counted), days)
    q0, q1, v0, v1 = (F.col(c) for c in ("q0", "q1", "v0", "v1"))
    finite = (F.abs(q0) < float("inf")) & (F.abs(q1) < float("inf")) & (q0 != 0) & (q1 != 0)
    # Sums of decimals do not depend on their order, so totals at half a cent are rounded alike each time.
    worth = F.when(q0 == q1, v1.cast(PRECISE)).otherwise((v1.cast("double") * q0 / F.when(q1 != 0, q1)).cast(PRECISE))
    market = F.when(finite, worth - v0).otherwise(F.lit(0)).cast(PRECISE)
    moves = steps.select("account", F.trunc("day", "month").alias("month"), (v1 - v0).cast(PRECISE).alias("change"), market.alias("market"))
    monthly = moves.groupBy("account", "month").agg(F.sum("change").alias("change"), F.sum("market").alias("market"))
    named = monthly.join(advisors, "account", "left").groupBy(F.coalesce("advisor", F.lit("")).alias("advisor"), "month").agg(
        F.sum("change").alias("change"), F.sum("market").alias("market"))
    return named.select("advisor", "month", F.round(F.col("change") - F.col("market"), 2).cast("double").alias("flow"),
                        F.round("market", 2).cast("double").alias("market"))
