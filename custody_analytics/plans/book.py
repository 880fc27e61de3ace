"""Current book: dimensions and what each account holds on the latest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custody_analytics.operators import dimensions as dim
from custody_analytics.operators import positions as pos
from custody_analytics.plans.context import ReportContext


def account_advisor_map(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Advisor of every account on the report date: an active override beats the latest base month."""
    ctx = ReportContext(spark, root, as_of)
    return dim.advisor_map(ctx.tables.advisor_base, ctx.tables.advisor_overrides, ctx.as_of)


def account_client_names(spark: SparkSession, root: str) -> DataFrame:
    """One client name per account: the greatest non-blank name over the revenue history."""
    return dim.client_names(ReportContext(spark, root).tables.revenue)


def latest_account_profile(spark: SparkSession, root: str) -> DataFrame:
    """Investor profile of each account's newest suitability extraction, expiry ignored."""
    return dim.latest_profile(ReportContext(spark, root).tables.suitability)


def active_advisors(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Advisors active on the report date (latest base month and active overrides)."""
    ctx = ReportContext(spark, root, as_of)
    return dim.active_advisors(ctx.tables.advisor_base, ctx.tables.advisor_overrides, ctx.as_of)


def account_auc_latest(spark: SparkSession, root: str) -> DataFrame:
    """AuC per account on the latest snapshot."""
    return pos.account_auc_latest(ReportContext(spark, root).tables.positions)


def auc_by_account_class(spark: SparkSession, root: str, as_of=None, scope: dim.Scope | None = None,
                         dimensions: str | None = None) -> DataFrame:
    """Current book view: AuC per account and class with client, advisor and profile."""
    ctx = ReportContext(spark, root, as_of, scope, dimensions)
    return pos.auc_by_account_class(ctx.tables.positions, ctx.names, ctx.advisors, ctx.profiles, ctx.allowed)


def auc_by_class(spark: SparkSession, root: str, as_of=None, scope: dim.Scope | None = None,
                 dimensions: str | None = None) -> DataFrame:
    """Office AuC per class on the latest snapshot, from the rounded per-account values."""
    ctx = ReportContext(spark, root, as_of, scope, dimensions)
    return pos.auc_by_class(pos.account_class_auc(ctx.tables.positions, ctx.allowed))


def profile_renewals(spark: SparkSession, root: str, as_of=None, notice_days: int = 90) -> DataFrame:
    """Funded accounts whose investor profile is missing, expired or expires within ``notice_days``."""
    ctx = ReportContext(spark, root, as_of)
    funded = pos.account_auc_latest(ctx.tables.positions).where("auc > 0").select("account", "auc")
    return dim.profile_renewals(funded, ctx.tables.suitability, ctx.names, ctx.advisors, ctx.as_of, notice_days)


def account_holdings(spark: SparkSession, root: str, account: str | None = None, scope: dim.Scope | None = None,
                     as_of=None, dimensions: str | None = None) -> DataFrame:
    """Holdings of one account on the latest snapshot; by default the account with the largest AuC.

    An account outside the caller's scope yields no rows.
    """
    ctx = ReportContext(spark, root, as_of, scope, dimensions)
    positions = ctx.tables.positions
    who = account if account is not None else pos.largest_account(positions)
    return pos.account_holdings(positions, who, ctx.allowed)


def class_holdings(spark: SparkSession, root: str, asset_class: str = "Renda Fixa", as_of=None,
                   scope: dim.Scope | None = None, dimensions: str | None = None) -> DataFrame:
    """Every current holding of one class with client and advisor, largest first."""
    ctx = ReportContext(spark, root, as_of, scope, dimensions)
    return pos.class_holdings(ctx.tables.positions, asset_class, ctx.names, ctx.advisors, ctx.allowed)


def auc_summary(spark: SparkSession, root: str, scope: dim.Scope | None = None, as_of=None,
                dimensions: str | None = None) -> DataFrame:
    """Headline AuC and active accounts on the latest snapshot."""
    ctx = ReportContext(spark, root, as_of, scope, dimensions)
    return pos.auc_summary(ctx.tables.positions, ctx.allowed)


def option_positions(spark: SparkSession, root: str, scope: dim.Scope | None = None, as_of=None,
                     dimensions: str | None = None) -> DataFrame:
    """Option positions on the latest day that has options, with client."""
    ctx = ReportContext(spark, root, as_of, scope, dimensions)
    return pos.option_positions(ctx.tables.positions, ctx.names, ctx.allowed)


def underlying_prices(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Latest close of each underlying referenced by current option positions."""
    ctx = ReportContext(spark, root, as_of)
    return pos.underlying_prices(pos.current_options(ctx.tables.positions), ctx.tables.quotes, ctx.as_of)


def asset_class_daily_auc(spark: SparkSession, root: str) -> DataFrame:
    """AuC and accounts per day and class over the whole history."""
    return pos.asset_class_daily_auc(ReportContext(spark, root).tables.positions)


def approx_daily_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct accounts per stored day over the whole history."""
    return pos.approx_daily_accounts(ReportContext(spark, root).tables.positions)


def issuer_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Current holdings value and account count per issuer."""
    return pos.issuer_exposure(ReportContext(spark, root).tables.positions)


def advisor_book_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Per advisor: accounts, AuC on the latest snapshot and twelve-month revenue of those accounts."""
    ctx = ReportContext(spark, root, as_of)
    return pos.advisor_book_summary(ctx.tables.positions, ctx.revenue_in("12m"), ctx.advisors)


def advisor_scoped_positions(spark: SparkSession, root: str, advisor: str | None = None, as_of=None) -> DataFrame:
    """Latest-snapshot rows visible to one advisor; by default the advisor with the most accounts."""
    ctx = ReportContext(spark, root, as_of)
    who = F.lit(advisor) if advisor is not None else pos.busiest_advisor(ctx.advisors)
    return pos.advisor_scoped_positions(ctx.tables.positions, ctx.advisors, who)


def maturity_ladder(spark: SparkSession, root: str, as_of=None, months: int = 12) -> DataFrame:
    """Value maturing per month and class over the next twelve months, for reinvestment planning."""
    from custody_analytics.operators.alerts import NOT_MATURING

    ctx = ReportContext(spark, root, as_of)
    return pos.maturity_ladder(ctx.tables.positions, ctx.as_of, months, NOT_MATURING)


def class_allocation_drift(spark: SparkSession, root: str, lag_days: int = 30) -> DataFrame:
    """Each account's class shares on the latest snapshot against the snapshot ``lag_days`` earlier."""
    from custody_analytics.operators.periods import prior_snapshot_date

    positions = ReportContext(spark, root).tables.positions
    return pos.class_allocation_drift(positions, prior_snapshot_date(positions, lag_days))
