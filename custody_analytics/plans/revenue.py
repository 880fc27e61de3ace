"""Revenue reports over the last twelve months (or another period)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custody_analytics.functions.keys import strip_ws
from custody_analytics.operators import dimensions as dim
from custody_analytics.operators import revenue as rv
from custody_analytics.plans.context import ReportContext


def _lines(spark: SparkSession, root: str, period, as_of, scope: dim.Scope | None) -> DataFrame:
    ctx = ReportContext(spark, root, as_of)
    return dim.scope_revenue(ctx.revenue_in(period), scope)


def revenue_kpis(spark: SparkSession, root: str, period="12m", as_of=None, scope=None) -> DataFrame:
    """Office revenue headline: commission, net commission, payout and what the office keeps."""
    return rv.revenue_kpis(_lines(spark, root, period, as_of, scope))


def revenue_by_month(spark: SparkSession, root: str, period="12m", as_of=None, scope=None) -> DataFrame:
    """Monthly revenue series with office revenue per billing month."""
    return rv.revenue_by_month(_lines(spark, root, period, as_of, scope))


def advisor_revenue_by_month(spark: SparkSession, root: str, advisor: str | None, period="12m", as_of=None) -> DataFrame:
    """Monthly series of one advisor's own revenue lines; a missing or blank name is an error, not all advisors."""
    return revenue_by_month(spark, root, period, as_of, dim.Scope("assessor", advisor))


def revenue_by_month_scoped(spark: SparkSession, root: str, period="12m", as_of=None) -> DataFrame:
    """Monthly series of the advisor with the most revenue lines of all time."""
    name = F.upper(strip_ws(F.col("advisor"))).alias("name")
    lines = ReportContext(spark, root).tables.revenue.groupBy(name).count().where("name <> ''")
    busiest = lines.orderBy(F.desc("count"), "name").first()
    return advisor_revenue_by_month(spark, root, busiest["name"] if busiest else None, period, as_of)


def revenue_by_advisor(spark: SparkSession, root: str, period="12m", as_of=None, scope=None) -> DataFrame:
    """Commission and payout per advisor as written on the lines, largest payout first."""
    return rv.revenue_by_advisor(_lines(spark, root, period, as_of, scope))


def revenue_by_category(spark: SparkSession, root: str, period="12m", as_of=None, scope=None) -> DataFrame:
    """Commission and payout per payout category, largest payout first."""
    return rv.revenue_by_category(_lines(spark, root, period, as_of, scope))


def top_clients(spark: SparkSession, root: str, period="12m", as_of=None, scope=None, n: int = 100) -> DataFrame:
    """The client names with the largest advisor payout."""
    return rv.top_clients(_lines(spark, root, period, as_of, scope), n)


def revenue_by_advisor_month(spark: SparkSession, root: str, period="12m", as_of=None, scope=None) -> DataFrame:
    """Monthly commission, payout and office revenue per advisor."""
    return rv.revenue_by_advisor_month(_lines(spark, root, period, as_of, scope))


def revenue_by_advisor_category(spark: SparkSession, root: str, period="12m", as_of=None, scope=None) -> DataFrame:
    """Commission and payout per advisor and payout category."""
    return rv.revenue_by_advisor_category(_lines(spark, root, period, as_of, scope))


def revenue_detail(spark: SparkSession, root: str, period="12m", as_of=None, scope=None, n: int = 10_000) -> DataFrame:
    """Line-level listing, newest billing month first, capped at ``n`` lines."""
    return rv.revenue_detail(_lines(spark, root, period, as_of, scope), n)


def _client(spark: SparkSession, root: str, client: str | None, period, as_of) -> DataFrame:
    ctx = ReportContext(spark, root, as_of)
    who = client if client is not None else rv.busiest_client(ctx.tables.revenue)
    return rv.client_lines(ctx.revenue_in(period), who)


def client_revenue_by_month(spark: SparkSession, root: str, client: str | None = None, period="12m",
                            as_of=None) -> DataFrame:
    """Monthly revenue of one client; by default the client with the most lines."""
    return rv.revenue_by_month(_client(spark, root, client, period, as_of))


def client_revenue_by_category(spark: SparkSession, root: str, client: str | None = None, period="12m",
                               as_of=None) -> DataFrame:
    """Revenue of one client per payout category; by default the client with the most lines."""
    return rv.revenue_by_category(_client(spark, root, client, period, as_of))

