"""Account alerts: idle cash, upcoming maturities, low return on assets, dormancy and AuC drops.

Each detector has two presets: a limited *interactive* list for the alerts page and an unlimited *batch*
list that feeds the advisor priority rules. Every limit has a total order, so results are deterministic.
Detectors aggregate per account first (map-side partial aggregation absorbs a hot account) and join
the account dimensions afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custody_analytics.functions.dates import as_date
from custody_analytics.functions.keys import strip_ws
from custody_analytics.functions.money import money, ratio, round_money
from custody_analytics.operators.dimensions import LENDING, enrich_accounts, restrict
from custody_analytics.operators.history import auc_change
from custody_analytics.operators.positions import CASH, OPTIONS, account_auc, counts_toward_auc, with_account
from custody_analytics.operators.periods import latest_snapshot

MIN_CASH = 5000
NOT_MATURING = ("Ação", CASH, LENDING, OPTIONS)
MIN_FUNDED_AUC = 1000
BATCH_DORMANCY_ORIGIN = dt.date(2020, 1, 1)


def _enrich(df: DataFrame, names: DataFrame, advisors: DataFrame) -> DataFrame:
    out = enrich_accounts(df, names, advisors)
    return out.withColumn("advisor", F.upper(strip_ws(F.col("advisor"))))


def idle_cash(positions: DataFrame, names: DataFrame, advisors: DataFrame, minimum: float = MIN_CASH,
              n: int | None = 50, allowed: DataFrame | None = None) -> DataFrame:
    """Accounts whose cash (current account plus invested cash) is at least ``minimum`` today.

    With ``n`` (interactive) the top ``n`` by cash with cash as a share of AuC; without (batch) every
    such account and no share.
    """
    snap = restrict(with_account(latest_snapshot(positions)), allowed)
    if n is None:
        per = snap.where(F.col("asset_class") == CASH).groupBy("account").agg(money("gross_value").alias("cash"))
        per = per.where(F.col("cash") >= minimum)
        return _enrich(per, names, advisors).select("account", "client", "advisor", "cash").orderBy(
            F.col("cash").desc(), "account"
        )
    per = snap.groupBy("account").agg(
        round_money(F.sum(F.when(F.col("asset_class") == CASH, F.col("gross_value")))).alias("cash"),
        round_money(F.sum(F.when(counts_toward_auc(), F.col("gross_value")))).alias("auc"),
    )
    top = per.where(F.col("cash") >= minimum).orderBy(F.col("cash").desc(), "account").limit(n)
    top = top.withColumn("cash_pct", ratio(F.col("cash"), F.col("auc"), 100.0, 1))
    return _enrich(top, names, advisors).select("account", "client", "advisor", "cash", "auc", "cash_pct").orderBy(
        F.col("cash").desc(), "account"
    )


def upcoming_maturities(positions: DataFrame, names: DataFrame, advisors: DataFrame, as_of, horizon_days: int,
                        n: int | None, by_subclass: bool, allowed: DataFrame | None = None) -> DataFrame:
    """Holdings maturing in ``[as_of, as_of + horizon_days]``, excluding stocks, cash, lending and options.

    Interactive: 90 days, keyed also by subclass, the first ``n`` by maturity. Batch: 30 days, no limit.
    """
    a = as_date(as_of)
    rows = restrict(with_account(latest_snapshot(positions)), allowed).where(
        F.col("maturity_date").between(a, F.date_add(a, horizon_days))
        & F.col("asset_class").isNotNull()
        & ~F.col("asset_class").isin(*NOT_MATURING)
    )
    keys = ["account", "asset_class"] + (["subclass"] if by_subclass else []) + ["name", "maturity_date"]
    per = rows.groupBy(*keys).agg(money("gross_value").alias("value")).withColumn(
        "days_left", F.datediff(F.col("maturity_date"), a)
    )
    order = [F.col("maturity_date").asc(), F.col("value").desc(), "account", "asset_class"] + (
        [F.col("subclass").asc_nulls_first()] if by_subclass else []
    ) + [F.col("name").asc_nulls_first()]
    if n is not None:
        per = per.orderBy(*order).limit(n)
    cols = ["account", "client", "advisor", "asset_class"] + (["subclass"] if by_subclass else []) + [
        "name", "maturity_date", "days_left", "value"]
    return _enrich(per, names, advisors).select(*cols).orderBy(*order)


def lowest_roa_accounts(revenue: DataFrame, positions: DataFrame, names: DataFrame, advisors: DataFrame, as_of,
                        n: int = 50, annualization: int = 12, allowed: DataFrame | None = None) -> DataFrame:
    """The ``n`` accounts with the lowest revenue over their mean daily AuC since twelve months ago.

    Revenue is the gross revenue of lines with a non-blank advisor billed since then (no upper bound); the
    mean is over the days the account appears. The twelve-month sum is annualised again by default,
    which ranks the same as the true annual rate (``annualization=1``).
    """
    lo = F.add_months(as_date(as_of), -12)
    rev = (
        revenue.where((F.col("reference_date") >= lo) & (strip_ws(F.col("advisor")) != ""))
        .groupBy(F.col("account_id").cast("string").alias("account"))
        .agg(money("gross_revenue").alias("gross_revenue"))
    )
    daily = (
        with_account(positions.where((F.col("snapshot_date") >= lo) & counts_toward_auc()))
        .groupBy("account", "snapshot_date")
        .agg(F.sum("gross_value").alias("_d"))
    )
    avg = daily.groupBy("account").agg(round_money(F.avg("_d")).alias("avg_auc"))
    both = restrict(rev.join(avg, "account").where(F.col("avg_auc") > 0), allowed)
    both = both.withColumn("roa_pct", ratio(F.col("gross_revenue"), F.col("avg_auc"), 100.0 * annualization, 4))
    top = both.orderBy(F.col("roa_pct").asc(), "account").limit(n)
    return _enrich(top, names, advisors).select(
        "account", "client", "advisor", "gross_revenue", "avg_auc", "roa_pct"
    ).orderBy("roa_pct", "account")


def dormant_accounts(revenue: DataFrame, positions: DataFrame, names: DataFrame, advisors: DataFrame, as_of,
                     days: int, n: int | None, never_billed_from: dt.date | None,
                     allowed: DataFrame | None = None) -> DataFrame:
    """Funded accounts (AuC above 1,000 today) with no revenue for strictly more than ``days`` days.

    Never-billed accounts count from ``never_billed_from`` (batch: 2020-01-01) or, when it is None,
    from their first stored snapshot (interactive).
    """
    a = as_date(as_of)
    funded = restrict(account_auc(latest_snapshot(positions)).where(F.col("auc") > MIN_FUNDED_AUC), allowed)
    last_rev = revenue.groupBy(F.col("account_id").cast("string").alias("account")).agg(
        F.max("reference_date").alias("last_revenue_date")
    )
    cand = funded.join(last_rev, "account", "left").where(
        F.col("last_revenue_date").isNull() | (F.col("last_revenue_date") < F.date_sub(a, days))
    )
    if never_billed_from is None:
        unbilled = cand.where("last_revenue_date is null").select("account")
        first = with_account(positions).join(unbilled, "account", "left_semi").groupBy("account").agg(F.min("snapshot_date").alias("_first"))
        cand = cand.join(first, "account", "left")
        origin = F.col("_first")
    else:
        origin = as_date(never_billed_from)
    cand = cand.withColumn("days_dormant", F.datediff(a, F.coalesce(F.col("last_revenue_date"), origin)))
    order = [F.col("days_dormant").desc(), F.col("account").asc()]
    if n is not None:
        cand = cand.orderBy(*order).limit(n)
    return _enrich(cand, names, advisors).select(
        "account", "client", "advisor", "auc", "last_revenue_date", "days_dormant"
    ).orderBy(*order)


def auc_drops(positions: DataFrame, names: DataFrame, advisors: DataFrame, lag_days: int = 60,
              n: int | None = 50, allowed: DataFrame | None = None) -> DataFrame:
    """Accounts on both the latest snapshot and the one ``lag_days`` earlier whose AuC fell.

    Most negative change first; ``n`` limits the interactive list.
    """
    ch = restrict(auc_change(positions, lag_days), allowed).where(
        F.col("prior_auc").isNotNull() & (F.col("auc") < F.col("prior_auc")))
    ch = ch.withColumn("delta", (F.col("auc") - F.col("prior_auc")).cast("decimal(38,2)")).withColumn(
        "change_pct", ratio(F.col("delta"), F.col("prior_auc"), 100.0, 1)
    )
    order = [F.col("delta").asc(), F.col("account").asc()]
    if n is not None:
        ch = ch.orderBy(*order).limit(n)
    return _enrich(ch, names, advisors).select(
        "account", "client", "advisor", "auc", "prior_auc", "delta", "change_pct"
    ).orderBy(*order)


# Points per alert kind and the order in which kinds are listed and break ties.
ALERT_POINTS = {"cash": 3, "maturity": 2, "dormant": 2, "drop": 1}
ALERT_ORDER = ["cash", "maturity", "dormant", "drop"]


def _ranked(df: DataFrame, kind: str, order: list) -> DataFrame:
    """Tag a limited alert list with its kind and each row's position in the list.

    The lists are already cut to a fixed length, so the unpartitioned window sees at most that many rows.
    """
    w = Window.orderBy(*order)
    cash = F.col("cash") if kind == "cash" else F.lit(None).cast("decimal(38,2)")
    return df.select(
        "account", "client", "advisor", cash.alias("cash"), F.lit(kind).alias("kind"),
        F.lit(ALERT_ORDER.index(kind)).alias("kind_order"), F.row_number().over(w).alias("list_rank"),
    )


def priority_accounts(cash: DataFrame, maturities: DataFrame, dormant: DataFrame, drops: DataFrame,
                      n: int = 20) -> DataFrame:
    """Score accounts over the four interactive lists and keep the ``n`` that most need attention.

    Score: 3 for cash, 2 for any maturity, 2 for dormancy, 1 for a drop. Ties: the first alert kind in
    list order, then the account's position in that list.
    """
    tagged = (
        _ranked(cash, "cash", [F.col("cash").desc(), "account"])
        .unionByName(_ranked(maturities, "maturity", [F.col("maturity_date").asc(), F.col("value").desc(), "account",
                                                       "asset_class", F.col("subclass").asc_nulls_first(),
                                                       F.col("name").asc_nulls_first()]))
        .unionByName(_ranked(dormant, "dormant", [F.col("days_dormant").desc(), "account"]))
        .unionByName(_ranked(drops, "drop", [F.col("delta").asc(), "account"]))
    )
    per_kind = tagged.groupBy("account", "kind", "kind_order").agg(
        F.min("list_rank").alias("list_rank"), F.max("cash").alias("cash"), F.max("client").alias("client"),
        F.max("advisor").alias("advisor"),
    )
    points = F.create_map(*[F.lit(x) for kv in ALERT_POINTS.items() for x in kv])
    per_account = per_kind.groupBy("account").agg(
        F.sum(F.element_at(points, F.col("kind"))).cast("int").alias("score"),
        F.array_sort(F.collect_list(F.struct("kind_order", "kind"))).alias("_kinds"),
        F.min("kind_order").alias("_first"),
        F.min_by("list_rank", "kind_order").alias("_rank"),
        F.max("cash").alias("cash"), F.max("client").alias("client"), F.max("advisor").alias("advisor"),
    )
    order = [F.col("score").desc(), F.col("_first").asc(), F.col("_rank").asc(), F.col("account").asc()]
    return per_account.orderBy(*order).limit(n).select(
        "account", "client", "advisor", "score", F.transform("_kinds", lambda k: k["kind"]).alias("alerts"), "cash",
    )
