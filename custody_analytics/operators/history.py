"""History report: daily AuC, account flows, monthly return on assets and movers.

Today's advisor map applies to the whole position history, while revenue keeps the advisor written on
each line; this is deliberate and not a point-in-time join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custody_analytics.functions.keys import strip_ws
from custody_analytics.functions.money import money, ratio, round_money
from custody_analytics.operators.dimensions import enrich_accounts
from custody_analytics.operators.periods import latest_date, prior_snapshot_date
from custody_analytics.operators.positions import account_auc, counts_toward_auc, with_account

DASH = "—"


def daily_auc(positions_in_period: DataFrame) -> DataFrame:
    """``day, auc``: AuC per stored day, ascending; days with no counted rows have no row."""
    return (
        positions_in_period.where(counts_toward_auc())
        .groupBy(F.col("snapshot_date").alias("day"))
        .agg(money("gross_value").alias("auc"))
        .orderBy("day")
    )


def account_flows(positions: DataFrame, first_seen: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """``month, opened, closed, net`` per month of the period ``[lo, hi]``.

    Opened counts first-seen days in the period. Closed counts accounts whose last stored day (any
    class) falls in a month of the period that precedes the month of the table's latest snapshot.
    """
    opened = (
        first_seen.where(F.col("first_seen_date").between(lo, hi))
        .groupBy(F.trunc("first_seen_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("opened"))
    )
    latest_month = F.trunc(latest_date(positions, "snapshot_date"), "month")
    last_seen = with_account(positions).groupBy("account").agg(F.max("snapshot_date").alias("last_seen"))
    m = F.trunc("last_seen", "month")
    closed = (
        last_seen.where(m.between(F.trunc(lo, "month"), F.trunc(hi, "month")) & (m < latest_month))
        .groupBy(m.alias("month"))
        .agg(F.count(F.lit(1)).alias("closed"))
    )
    return (
        opened.join(closed, "month", "full_outer")
        .select(
            "month",
            F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
            F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
        )
        .withColumn("net", F.col("opened") - F.col("closed"))
        .orderBy("month")
    )


def monthly_roa(revenue_in_period: DataFrame, positions_in_period: DataFrame, annualization: int = 12) -> DataFrame:
    """Monthly revenue sums against the month's mean daily AuC, with an annualised ROA in percent.

    Only months with revenue appear. The mean is rounded to cents before the ratio and to units in the
    output; the ratio is null unless the mean is positive.
    """
    sums = [money(c).alias(c) for c in ("gross_revenue", "net_revenue", "net_commission", "net_payout")]
    rev = revenue_in_period.groupBy(F.trunc("reference_date", "month").alias("month")).agg(*sums)
    daily = positions_in_period.where(counts_toward_auc()).groupBy("snapshot_date").agg(
        F.sum("gross_value").alias("day_auc")
    )
    monthly = daily.groupBy(F.trunc("snapshot_date", "month").alias("month")).agg(
        round_money(F.avg("day_auc")).alias("_a")
    )
    out = rev.join(monthly, "month", "left")
    a = F.col("_a")
    return out.select(
        "month", "gross_revenue", "net_revenue", "net_commission", "net_payout",
        F.coalesce(round_money(a, 0), F.lit(0).cast("decimal(38,0)")).alias("avg_auc"),
        ratio(F.col("gross_revenue"), a, 100.0 * annualization, 4).alias("roa_pct"),
    ).orderBy("month")


def auc_change(positions: DataFrame, lag_days: int) -> DataFrame:
    """``account, auc, prior_auc (nullable), delta`` between the latest snapshot and the one ``lag_days`` before.

    Only accounts on the latest snapshot appear; nothing appears when no earlier snapshot qualifies.
    """
    latest = latest_date(positions, "snapshot_date")
    prior = prior_snapshot_date(positions, lag_days)
    now = account_auc(positions.where(F.col("snapshot_date") == latest))
    before = account_auc(positions.where(F.col("snapshot_date") == prior)).withColumnRenamed("auc", "prior_auc")
    return now.join(before, "account", "left").where(prior.isNotNull())


def top_movers(positions: DataFrame, names: DataFrame, advisors: DataFrame, lag_days: int = 30, n: int = 20) -> DataFrame:
    """The ``n`` accounts with the largest absolute AuC change; a new account has prior AuC 0."""
    ch = auc_change(positions, lag_days).withColumn(
        "prior_auc", F.coalesce(F.col("prior_auc"), F.lit(0).cast("decimal(38,2)"))
    ).withColumn("delta", (F.col("auc") - F.col("prior_auc")).cast("decimal(38,2)"))
    top = ch.orderBy(F.abs("delta").desc(), "account").limit(n)
    return enrich_accounts(top, names, advisors).select(
        "account", "client", "advisor", "auc", "prior_auc", "delta"
    ).orderBy(F.abs("delta").desc(), "account")


def top_revenue_sources(revenue_in_period: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` biggest (category, product, account, client, advisor) groups by gross revenue."""
    def dash(c: str) -> Column:
        t = strip_ws(F.col(c))
        return F.when(t.isNull() | (t == ""), F.lit(DASH)).otherwise(t).alias(c)

    keyed = revenue_in_period.select(
        strip_ws(F.col("category")).alias("category"), dash("product"), "account_id", dash("client"),
        F.coalesce(F.upper(strip_ws(F.col("advisor"))), F.lit("")).alias("advisor"),
        "gross_revenue", "net_revenue", "net_commission", "net_payout",
    ).where(F.col("category").isNotNull() & (F.col("category") != ""))
    keys = ["category", "product", "account_id", "client", "advisor"]
    sums = [money(c).alias(c) for c in ("gross_revenue", "net_revenue", "net_commission", "net_payout")]
    return keyed.groupBy(*keys).agg(*sums).orderBy(F.col("gross_revenue").desc(), *keys).limit(n)


def history_kpis(daily: DataFrame, flows: DataFrame, roa: DataFrame) -> DataFrame:
    """One headline row from the three history result sets (each side reduces to one row first)."""
    d = daily.agg(
        F.coalesce(F.max_by("auc", "day"), F.lit(0).cast("decimal(38,2)")).alias("auc"),
        F.when(F.count(F.lit(1)) >= 2, F.max_by("auc", "day") - F.min_by("auc", "day"))
        .otherwise(F.lit(0)).cast("decimal(38,2)").alias("auc_delta"),
    )
    opened = flows.agg(F.coalesce(F.sum("opened"), F.lit(0)).cast("long")).scalar()
    last_roa = roa.agg(F.max_by("roa_pct", "month")).scalar()
    net = roa.agg(F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("decimal(38,2)")).scalar()
    return d.select("auc", "auc_delta", opened.alias("opened"), last_roa.alias("roa_pct"), net.alias("net_revenue"))


def advisor_monthly_roa(revenue_in_period: DataFrame, positions_in_period: DataFrame, advisors: DataFrame,
                        annualization: int = 12) -> DataFrame:
    """Per advisor and month: gross revenue of the lines naming the advisor against the mean daily AuC
    of the accounts mapped to that advisor today, with the annualised ROA in percent.

    Advisors on revenue lines are trimmed and upper-cased (blank lines dropped); positions use today's
    advisor map for the whole period, as the office history does. Only advisor-months with revenue
    appear; the ROA is null unless the mean AuC is positive.
    """
    adv = F.upper(strip_ws(F.col("advisor")))
    rev = (
        revenue_in_period.where(adv.isNotNull() & (adv != ""))
        .groupBy(adv.alias("advisor"), F.trunc("reference_date", "month").alias("month"))
        .agg(money("gross_revenue").alias("gross_revenue"))
    )
    daily = (
        with_account(positions_in_period.where(counts_toward_auc()))
        .groupBy("account", "snapshot_date")
        .agg(F.sum("gross_value").alias("_v"))
        .join(advisors.where(F.col("advisor").isNotNull() & (F.col("advisor") != "")), "account")
        .groupBy("advisor", "snapshot_date")
        .agg(F.sum("_v").alias("_day"))
    )
    monthly = daily.groupBy("advisor", F.trunc("snapshot_date", "month").alias("month")).agg(
        round_money(F.avg("_day")).alias("avg_auc"))
    out = rev.join(monthly, ["advisor", "month"], "left")
    return out.select(
        "advisor", "month", "gross_revenue", F.coalesce("avg_auc", F.lit(0).cast("decimal(38,2)")).alias("avg_auc"),
        ratio(F.col("gross_revenue"), F.col("avg_auc"), 100.0 * annualization, 4).alias("roa_pct"),
    ).orderBy("advisor", "month")
