"""Account dimensions: advisor attribution, client names, investor profiles, access scope.

All dimension outputs are keyed by the canonical account text (``account``) so that position rows
(text accounts) and revenue rows (integer accounts) join on one column. They grow with the number of
accounts, so they are shuffled, never force-broadcast; adaptive execution broadcasts them when small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custody_analytics.functions.dates import as_date
from custody_analytics.functions.keys import account_text, canonical_account, strip_ws
from custody_analytics.operators.periods import latest_date

LENDING = "Aluguel de Ações"


def latest_base(base: DataFrame) -> DataFrame:
    """Rows of the monthly advisor base on its table-wide latest month."""
    return base.where(F.col("month") == latest_date(base, "month"))


def active_overrides(overrides: DataFrame, as_of) -> DataFrame:
    """Overrides whose inclusive interval contains ``as_of``; a null end is open."""
    a = as_date(as_of)
    return overrides.where((F.col("valid_from") <= a) & (F.col("valid_to").isNull() | (F.col("valid_to") >= a)))


def advisor_map(base: DataFrame, overrides: DataFrame, as_of) -> DataFrame:
    """``account_id, advisor``: an active override beats the latest monthly base.

    Among active overrides of one account the latest start wins, then the latest creation, then the
    smallest advisor text; among base rows the smallest advisor text. The advisor is trimmed and
    upper-cased.
    """
    # One aggregate picks the winning override: the smallest key (-start, -creation, advisor). Partial
    # aggregation keeps an account with very many overrides from landing whole in one task.
    key = F.struct(
        (-F.datediff(F.col("valid_from"), F.lit("1970-01-01").cast("date"))).alias("start"),
        (-F.coalesce(F.unix_micros(F.col("created_at")), F.lit(0))).alias("created"),
        F.col("advisor").alias("advisor"),
    )
    ov = (
        active_overrides(overrides, as_of)
        .groupBy("account_id")
        .agg(F.min_by("advisor", key).alias("_ov"))
        .withColumn("_has_ov", F.lit(True))
    )
    bs = latest_base(base).groupBy("account_id").agg(F.min("advisor").alias("_base"))
    return ov.join(bs, "account_id", "full_outer").select(
        "account_id",
        F.upper(strip_ws(F.when(F.col("_has_ov"), F.col("_ov")).otherwise(F.col("_base")))).alias("advisor"),
    )


def advisor_by_account(base: DataFrame, overrides: DataFrame, as_of) -> DataFrame:
    """``account, advisor``: the advisor map keyed by canonical account text."""
    return advisor_map(base, overrides, as_of).select(account_text("account_id").alias("account"), "advisor")


def active_advisors(base: DataFrame, overrides: DataFrame, as_of) -> DataFrame:
    """Distinct trimmed, upper-cased, non-empty advisor names of the latest base month and active overrides."""
    names = latest_base(base).select("advisor").unionByName(active_overrides(overrides, as_of).select("advisor"))
    clean = names.select(F.upper(strip_ws(F.col("advisor"))).alias("advisor"))
    return clean.where(F.col("advisor").isNotNull() & (F.col("advisor") != "")).distinct().orderBy("advisor")


def client_names(revenue: DataFrame) -> DataFrame:
    """``account_id, client``: the greatest non-blank client text of each account over all history."""
    return (
        revenue.where(F.col("client").isNotNull() & (strip_ws(F.col("client")) != ""))
        .groupBy("account_id")
        .agg(F.max("client").alias("client"))
    )


def client_by_account(revenue: DataFrame) -> DataFrame:
    """``account, client``: client names keyed by canonical account text."""
    return client_names(revenue).select(account_text("account_id").alias("account"), "client")


def latest_profile(suitability: DataFrame) -> DataFrame:
    """``account, profile, extracted_on``: the profile of each account's newest extraction, expiry ignored.

    When one extraction holds several rows for an account the smallest non-null profile wins.
    """
    per_day = suitability.groupBy(canonical_account("account_raw").alias("account"), "extracted_on").agg(
        F.min("profile").alias("profile")
    )
    return per_day.groupBy("account").agg(
        F.max_by("profile", "extracted_on").alias("profile"), F.max("extracted_on").alias("extracted_on")
    )


def profile_renewals(funded: DataFrame, suitability: DataFrame, names: DataFrame, advisors: DataFrame, as_of, notice_days: int = 90) -> DataFrame:
    """Funded accounts (``account, auc``) whose investor profile is missing, expired or due within ``notice_days``.

    Only an account's newest extraction counts. Of equally new rows the latest expiry counts, and the
    profile is that of ``latest_profile``. A profile without an expiry is missing; ``days_left`` is negative
    once expired.
    """
    a = as_date(as_of)
    dated = suitability.select(canonical_account("account_raw").alias("account"), "extracted_on", "expires_on")
    expiry = dated.groupBy("account", "extracted_on").agg(F.max("expires_on").alias("expires_on")).groupBy("account").agg(
        F.max_by("expires_on", "extracted_on").alias("expires_on"))
    known = funded.join(latest_profile(suitability).drop("extracted_on"), "account", "left").join(expiry, "account", "left")
    state = (
        F.when(F.col("profile").isNull() | F.col("expires_on").isNull(), "missing")
        .when(F.col("expires_on") < a, "expired")
        .when(F.col("expires_on") <= F.date_add(a, notice_days), "due")
    )
    due = known.withColumn("state", state).where("state is not null")
    return enrich_accounts(due, names, advisors).select(
        "account", "client", "advisor", "profile", "expires_on", F.datediff("expires_on", a).alias("days_left"), "state", "auc")


def enrich_accounts(df: DataFrame, names: DataFrame, advisors: DataFrame) -> DataFrame:
    """Add ``client`` and ``advisor`` to rows keyed by ``account``; missing values become ``''``.

    Aggregate first, then enrich: the joins then see one row per account, not per holding.
    """
    out = df.join(names, "account", "left").join(advisors, "account", "left")
    return out.withColumn("client", F.coalesce(F.col("client"), F.lit(""))).withColumn(
        "advisor", F.coalesce(F.upper(F.col("advisor")), F.lit(""))
    )


@dataclass(frozen=True)
class Scope:
    """Row-level access of the caller.

    ``admin`` and ``backoffice`` see everything, or one chosen advisor; an ``assessor`` sees only the
    accounts mapped to their own name. A scope that needs an advisor name and has none is an error.
    """

    role: str = "admin"
    advisor: str | None = None
    user_id: str | None = None

    def advisor_filter(self) -> str | None:
        """The upper-cased advisor name rows must match, or None when the scope sees everything."""
        if self.role in ("admin", "backoffice"):
            return self.advisor.strip().upper() if self.advisor else None
        if not self.advisor or not self.advisor.strip():
            raise ValueError("an advisor scope needs the advisor's name")
        return self.advisor.strip().upper()


def scope_positions(df: DataFrame, advisors: DataFrame, scope: Scope | None) -> DataFrame:
    """Keep position rows (keyed by ``account``) whose account maps to the scoped advisor, ignoring case."""
    name = scope.advisor_filter() if scope else None
    if name is None:
        return df
    allowed = advisors.where(F.upper(strip_ws(F.col("advisor"))) == name).select("account")
    return df.join(allowed, "account", "left_semi")


def allowed_accounts(advisors: DataFrame, scope: Scope | None) -> DataFrame | None:
    """Accounts a scope may see (``account`` column), or None when it sees every account."""
    name = scope.advisor_filter() if scope else None
    if name is None:
        return None
    return advisors.where(F.upper(strip_ws(F.col("advisor"))) == name).select("account")


def restrict(df: DataFrame, allowed: DataFrame | None) -> DataFrame:
    """Keep rows (keyed by ``account``) of allowed accounts; no-op without a restriction."""
    return df if allowed is None else df.join(allowed, "account", "left_semi")


def scope_revenue(df: DataFrame, scope: Scope | None) -> DataFrame:
    """Keep revenue lines whose own advisor column, trimmed, equals the scoped advisor ignoring case."""
    name = scope.advisor_filter() if scope else None
    if name is None:
        return df
    return df.where(F.upper(strip_ws(F.col("advisor"))) == name)


def scope_records(df: DataFrame, scope: Scope | None, owner_col: str = "owner_uid") -> DataFrame:
    """Keep records owned by the caller unless the role is privileged."""
    if scope is None or scope.role in ("admin", "backoffice"):
        return df
    return df.where(F.col(owner_col) == F.lit(scope.user_id))
