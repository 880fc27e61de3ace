"""Current-position views: assets under custody (AuC) per account, class and issuer.

AuC is the summed gross value of holdings, stock lending excluded; rows with a null class are
excluded too. Aggregations run before any dimension join, so joins see one row per account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custody_analytics.functions.dates import as_date
from custody_analytics.functions.keys import canonical_account, strip_ws
from custody_analytics.functions.money import money, ratio, round_money
from custody_analytics.operators.dimensions import LENDING, enrich_accounts, restrict
from custody_analytics.operators.periods import latest_date, latest_snapshot

CASH = "Caixa"
OPTIONS = "Derivativo"

# Option underlyings whose quote symbol is not the ticker plus ".SA".
UNDERLYING_ALIASES = {
    "VALEON": "VALE3.SA",
    "PETRPN": "PETR4.SA",
    "PETRPP": "PETR3.SA",
    "BRADPN": "BBDC4.SA",
    "RENTON": "RENT3.SA",
}


def counts_toward_auc(asset_class: Column | None = None) -> Column:
    """Rows that count toward AuC: a non-null class other than stock lending."""
    c = F.col("asset_class") if asset_class is None else asset_class
    return c.isNotNull() & (c != LENDING)


def with_account(df: DataFrame, raw: str = "account_raw") -> DataFrame:
    """Add the canonical ``account`` key."""
    return df.withColumn("account", canonical_account(F.col(raw)))


def account_auc(snapshot: DataFrame) -> DataFrame:
    """``account, auc``: AuC per canonical account of the given rows, rounded to cents."""
    return (
        with_account(snapshot.where(counts_toward_auc()))
        .groupBy("account")
        .agg(money("gross_value").alias("auc"))
    )


def account_auc_latest(positions: DataFrame) -> DataFrame:
    """``account, auc, snapshot_date``: AuC per account on the latest stored snapshot."""
    latest = latest_date(positions, "snapshot_date")
    return account_auc(positions.where(F.col("snapshot_date") == latest)).select(
        "account", "auc", latest.alias("snapshot_date")
    )


def account_class_auc(positions: DataFrame, allowed: DataFrame | None = None) -> DataFrame:
    """``account, asset_class, auc, snapshot_date`` on the latest snapshot, rounded to cents."""
    return (
        restrict(with_account(latest_snapshot(positions).where(counts_toward_auc())), allowed)
        .groupBy("account", "asset_class")
        .agg(money("gross_value").alias("auc"), F.max("snapshot_date").alias("snapshot_date"))
    )


def auc_by_account_class(positions: DataFrame, names: DataFrame, advisors: DataFrame, profiles: DataFrame,
                         allowed: DataFrame | None = None) -> DataFrame:
    """The current book: AuC per account and class with client, advisor and investor profile.

    ``allowed`` (accounts) restricts the rows to a scope; the latest date stays table-wide.
    """
    out = enrich_accounts(account_class_auc(positions, allowed), names, advisors).join(profiles.select("account", "profile"), "account", "left")
    out = out.withColumn("profile", F.coalesce(F.col("profile"), F.lit("Sem perfil")))
    sort_name = F.when(F.col("client") == "", F.col("account")).otherwise(F.col("client"))
    return out.orderBy(sort_name, "asset_class", "account").select(
        "account", "client", "advisor", "profile", "asset_class", "auc", "snapshot_date"
    )


def auc_by_class(account_classes: DataFrame) -> DataFrame:
    """Office AuC per class: the sum of the per-account values that were already rounded."""
    cls = F.coalesce(F.when(F.col("asset_class") != "", F.col("asset_class")), F.lit("Outros"))
    return (
        account_classes.groupBy(cls.alias("asset_class"))
        .agg(F.sum("auc").cast("decimal(38,2)").alias("auc"))
        .orderBy(F.col("auc").desc(), "asset_class")
    )


def largest_account(positions: DataFrame) -> Column:
    """The account with the greatest AuC on the latest snapshot (ties: smallest account), as a scalar."""
    top = account_auc(latest_snapshot(positions)).orderBy(F.col("auc").desc(), "account").limit(1)
    return top.select("account").scalar()


def account_holdings(positions: DataFrame, account: str | Column, allowed: DataFrame | None = None) -> DataFrame:
    """Detailed current holdings of one account (any padded form matches), lending excluded.

    With ``allowed``, an account outside the caller's scope yields no rows.
    """
    acc = F.lit(account) if isinstance(account, str) else account
    rows = restrict(with_account(latest_snapshot(positions).where(counts_toward_auc())).where(
        F.col("account") == canonical_account(acc)
    ), allowed)
    blank = F.lit("")
    return rows.select(
        "asset_class",
        *[F.coalesce(F.col(c), blank).alias(c) for c in ("subclass", "name", "ticker", "isin", "issuer", "rate_index")],
        F.coalesce(F.date_format("maturity_date", "yyyy-MM-dd"), blank).alias("maturity_date"),
        F.coalesce(F.col("quantity"), F.lit(0.0)).alias("quantity"),
        F.round(F.coalesce(F.col("price"), F.lit(0.0)), 4).alias("price"),
        round_money(F.coalesce(F.col("gross_value"), F.lit(0))).alias("gross_value"),
        round_money(F.coalesce(F.col("net_value"), F.lit(0))).alias("net_value"),
    ).orderBy("asset_class", F.col("gross_value").desc())


def class_holdings(positions: DataFrame, asset_class: str, names: DataFrame, advisors: DataFrame,
                   allowed: DataFrame | None = None) -> DataFrame:
    """Every current holding of one class across accounts, largest first, not aggregated."""
    rows = restrict(with_account(latest_snapshot(positions).where(F.col("asset_class") == asset_class)), allowed)
    return (
        enrich_accounts(rows.select("account", "name", "maturity_date", "gross_value"), names, advisors)
        .select("account", "client", "advisor", "name", "maturity_date", "gross_value")
        .orderBy(F.col("gross_value").desc(), "account")
    )


def auc_summary(positions: DataFrame, allowed: DataFrame | None = None) -> DataFrame:
    """One row: total AuC, exact count of distinct accounts and the snapshot date.

    An empty table gives ``(0, 0, null)``.
    """
    latest = latest_date(positions, "snapshot_date")
    kept = restrict(with_account(positions.where((F.col("snapshot_date") == latest) & counts_toward_auc())), allowed)
    return kept.agg(
        F.coalesce(money("gross_value"), F.lit(0).cast("decimal(38,2)")).alias("auc"),
        F.count_distinct("account").alias("active_accounts"),
    ).select("auc", "active_accounts", latest.alias("snapshot_date"))


def current_options(positions: DataFrame) -> DataFrame:
    """Option rows on the latest day that has options (which may precede the latest snapshot)."""
    opts = positions.where(F.col("asset_class") == OPTIONS)
    return opts.where(F.col("snapshot_date") == latest_date(opts, "snapshot_date"))


def option_positions(positions: DataFrame, names: DataFrame, allowed: DataFrame | None = None) -> DataFrame:
    """Current option rows with their accounts' clients."""
    rows = restrict(with_account(current_options(positions)), allowed)
    out = rows.join(names, "account", "left").withColumn("client", F.coalesce("client", F.lit("")))
    return out.select(
        "account", "client", "subclass", "name", "ticker", "maturity_date", "side", "quantity", "price",
        "gross_value", "extra_info", "snapshot_date",
    ).orderBy("account", "maturity_date")


def underlying_of(extra_info: Column) -> Column:
    """The token after ``Ref:`` in the extra info text, or null when there is none."""
    token = F.regexp_extract(extra_info, r"Ref: *([^ |]*)", 1)
    return F.when(token != "", token)


def quote_symbol(underlying: Column) -> Column:
    """Quote symbol of an underlying: a known alias, else the ticker plus ``.SA``."""
    aliases = F.create_map(*[F.lit(x) for kv in UNDERLYING_ALIASES.items() for x in kv])
    return F.coalesce(F.try_element_at(aliases, underlying), F.concat(underlying, F.lit(".SA")))


def underlying_prices(options: DataFrame, quotes: DataFrame, as_of, history_days: int = 5,
                      aliases: DataFrame | None = None) -> DataFrame:
    """``underlying, price``: last non-null close among each symbol's latest ``history_days`` quote days.

    ``aliases`` (``underlying, symbol``) replaces the built-in alias list when given; other underlyings
    are quoted as the ticker plus ``.SA``. Underlyings without such a close are omitted.
    """
    under = (
        options.select(underlying_of(F.col("extra_info")).alias("underlying"))
        .where(F.col("underlying").isNotNull())
        .distinct()
    )
    if aliases is None:
        under = under.withColumn("symbol", quote_symbol(F.col("underlying")))
    else:
        under = under.join(aliases.select("underlying", F.col("symbol").alias("_alias")), "underlying", "left").select(
            "underlying", F.coalesce(F.col("_alias"), F.concat(F.col("underlying"), F.lit(".SA"))).alias("symbol"))
    # Repeated quote rows collapse map-side first; the ranking then sees one row per symbol and day.
    days = quotes.where(F.col("quote_date") <= as_date(as_of)).groupBy("symbol", "quote_date").agg(
        F.max("close").alias("close"))
    recent = days.withColumn("_d", F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("quote_date").desc())))
    last_close = (
        recent.where((F.col("_d") <= history_days) & F.col("close").isNotNull())
        .groupBy("symbol")
        .agg(F.max_by("close", "quote_date").alias("close"))
    )
    return under.join(last_close, "symbol", "inner").select("underlying", F.round("close", 2).alias("price"))


def asset_class_daily_auc(positions: DataFrame) -> DataFrame:
    """AuC and distinct accounts per day and class over the whole history; null classes form a group."""
    return (
        with_account(positions)
        .groupBy("snapshot_date", "asset_class")
        .agg(money("gross_value").alias("auc"), F.count_distinct("account").alias("accounts"))
        .orderBy("snapshot_date", "asset_class")
    )


def approx_daily_accounts(positions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct accounts per day (HyperLogLog++), for dashboards over long histories."""
    return (
        with_account(positions)
        .groupBy("snapshot_date")
        .agg(F.approx_count_distinct("account", rsd).cast("double").alias("accounts"))
        .orderBy("snapshot_date")
    )


def issuer_exposure(positions: DataFrame) -> DataFrame:
    """Current value, distinct accounts and holdings per trimmed issuer, largest first."""
    rows = with_account(latest_snapshot(positions).where(counts_toward_auc())).withColumn(
        "issuer", strip_ws(F.col("issuer"))
    )
    return (
        rows.where(F.col("issuer").isNotNull() & (F.col("issuer") != ""))
        .groupBy("issuer")
        .agg(
            money("gross_value").alias("gross_value"),
            money("net_value").alias("net_value"),
            F.count_distinct("account").alias("accounts"),
            F.count(F.lit(1)).alias("holdings"),
        )
        .orderBy(F.col("gross_value").desc(), "issuer")
    )


def advisor_book_summary(positions: DataFrame, revenue_12m: DataFrame, advisors: DataFrame) -> DataFrame:
    """Per advisor: accounts on the latest snapshot, their AuC and their twelve-month gross revenue.

    ``revenue_12m`` holds the revenue lines of the period; ``advisors`` is keyed by ``account``.
    """
    kept = with_account(latest_snapshot(positions).where(counts_toward_auc()))
    per_account = kept.groupBy("account").agg(F.sum("gross_value").alias("_auc"))
    rev = revenue_12m.groupBy(F.col("account_id").cast("string").alias("account")).agg(
        F.sum("gross_revenue").alias("_rev")
    )
    joined = per_account.join(advisors, "account", "left").join(rev, "account", "left")
    return (
        joined.groupBy(F.coalesce(F.col("advisor"), F.lit("")).alias("advisor"))
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            round_money(F.sum("_auc")).alias("auc"),
            F.coalesce(round_money(F.sum("_rev")), F.lit(0).cast("decimal(38,2)")).alias("revenue_12m"),
        )
        .orderBy(F.col("auc").desc(), "advisor")
    )


def busiest_advisor(advisors: DataFrame) -> Column:
    """The advisor with the most mapped accounts (ties: smallest name), as a scalar."""
    top = (
        advisors.where(F.col("advisor").isNotNull())
        .groupBy("advisor")
        .count()
        .orderBy(F.col("count").desc(), "advisor")
        .limit(1)
    )
    return top.select("advisor").scalar()


def advisor_scoped_positions(positions: DataFrame, advisors: DataFrame, advisor: Column) -> DataFrame:
    """Latest-snapshot rows an advisor may see: numeric accounts mapped to them, case ignored."""
    rows = with_account(latest_snapshot(positions))
    allowed = advisors.where(F.upper(strip_ws(F.col("advisor"))) == F.upper(strip_ws(advisor))).select("account")
    return rows.join(allowed, "account", "left_semi").select(
        "account", "account_raw", "snapshot_date", "asset_class", "name", "gross_value", "net_value"
    )


def maturity_ladder(positions: DataFrame, as_of, months: int = 12, excluded: tuple[str, ...] = ()) -> DataFrame:
    """Value maturing per calendar month and class over ``[as_of, as_of + months]`` on the latest snapshot.

    Classes that do not mature (stocks, cash, lending, options) and null classes are excluded, as in the
    maturity alerts. ``holdings`` counts rows, ``accounts`` distinct canonical accounts.
    """
    a = as_date(as_of)
    rows = with_account(latest_snapshot(positions)).where(
        F.col("maturity_date").between(a, F.add_months(a, months))
        & F.col("asset_class").isNotNull() & ~F.col("asset_class").isin(*excluded)
    )
    return (
        rows.groupBy(F.trunc("maturity_date", "month").alias("month"), "asset_class")
        .agg(money("gross_value").alias("value"), F.count(F.lit(1)).alias("holdings"),
             F.count_distinct("account").alias("accounts"))
        .orderBy("month", "asset_class")
    )


def class_allocation_drift(positions: DataFrame, prior_date: Column) -> DataFrame:
    """Per account on both the latest snapshot and ``prior_date``: each class's share of AuC then and now.

    Shares are percentages of the account's AuC rounded to 2 places (0 for a class absent on one date);
    ``drift_pct`` is the change in share. The accounts' totals are sums of their classes.
    """
    latest = latest_date(positions, "snapshot_date")
    both = with_account(positions.where(
        ((F.col("snapshot_date") == latest) | (F.col("snapshot_date") == prior_date)) & counts_toward_auc()))
    now = F.when(F.col("snapshot_date") == latest, F.col("gross_value"))
    then = F.when(F.col("snapshot_date") == prior_date, F.col("gross_value"))
    per_class = both.groupBy("account", "asset_class").agg(F.sum(now).alias("_now"), F.sum(then).alias("_then"))
    totals = per_class.groupBy("account").agg(F.sum("_now").alias("_tnow"), F.sum("_then").alias("_tthen")).where(
        (F.col("_tnow") > 0) & (F.col("_tthen") > 0))
    j = per_class.join(totals, "account")
    share = ratio(F.coalesce(F.col("_now"), F.lit(0)), F.col("_tnow"), 100.0, 2)
    prior = ratio(F.coalesce(F.col("_then"), F.lit(0)), F.col("_tthen"), 100.0, 2)
    return j.select(
        "account", "asset_class", share.alias("share_pct"), prior.alias("prior_share_pct"),
        F.round(share - prior, 2).alias("drift_pct"),
    ).orderBy("account", "asset_class")
