"""Revenue reports over the custodian's payout lines.

"The three sums" are gross commission, net commission and net payout; office revenue is net
commission minus net payout, subtracted before rounding. Sums round half-up to cents after summing,
repeated lines count each time and null amounts are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custody_analytics.functions.dates import month_label
from custody_analytics.functions.keys import strip_ws
from custody_analytics.functions.money import money, round_money

OTHER_CATEGORY = "Outros"


def three_sums() -> list[Column]:
    """Gross commission, net commission and net payout, each summed and rounded to cents."""
    return [money(c).alias(c) for c in ("gross_commission", "net_commission", "net_payout")]


def office_revenue() -> Column:
    """Net commission minus net payout, subtracted before rounding."""
    return round_money(F.sum("net_commission") - F.sum("net_payout")).alias("office_revenue")


def month_of(date_col: str = "reference_date") -> Column:
    """First day of the billing month."""
    return F.trunc(F.col(date_col), "month").alias("month")


def payout_category() -> Column:
    """Payout category as stored, null as ``Outros``."""
    return F.coalesce(F.col("payout_category"), F.lit(OTHER_CATEGORY)).alias("payout_category")


def line_advisor() -> Column:
    """The advisor as written on the line, upper-cased but not trimmed."""
    return F.upper(F.col("advisor")).alias("advisor")


def revenue_kpis(lines: DataFrame) -> DataFrame:
    """One row: the three sums and office revenue (all null when there are no lines)."""
    return lines.agg(*three_sums(), office_revenue())


def revenue_by_month(lines: DataFrame) -> DataFrame:
    """The three sums and office revenue per billing month, ascending; empty months are not filled."""
    return (
        lines.groupBy(month_of())
        .agg(*three_sums(), office_revenue())
        .select("month", month_label(F.col("month")).alias("label"), "gross_commission", "net_commission",
                "net_payout", "office_revenue")
        .orderBy("month")
    )


def revenue_by_advisor(lines: DataFrame) -> DataFrame:
    """The three sums per advisor as written (untrimmed), largest payout first; null advisors dropped."""
    return (
        lines.where(F.col("advisor").isNotNull())
        .groupBy(line_advisor())
        .agg(*three_sums())
        .orderBy(F.col("net_payout").desc(), "advisor")
    )


def revenue_by_category(lines: DataFrame) -> DataFrame:
    """The three sums per payout category (null as ``Outros``), largest payout first."""
    return lines.groupBy(payout_category()).agg(*three_sums()).orderBy(F.col("net_payout").desc(), "payout_category")


def top_clients(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` advisor and client-name groups with the largest payout, with their revenue totals."""
    sums = [money(c).alias(c) for c in ("gross_revenue", "net_revenue", "gross_commission", "net_commission",
                                        "net_payout")]
    return (
        lines.where(F.col("client").isNotNull() & (F.col("client") != ""))
        .groupBy(F.coalesce(F.upper(F.col("advisor")), F.lit("")).alias("advisor"), "client")
        .agg(*sums)
        .orderBy(F.col("net_payout").desc(), "advisor", "client")
        .limit(n)
    )


def revenue_by_advisor_month(lines: DataFrame) -> DataFrame:
    """Monthly sums per advisor, by advisor then month."""
    return (
        lines.where(F.col("advisor").isNotNull())
        .groupBy(line_advisor(), month_of())
        .agg(*three_sums(), office_revenue())
        .select("advisor", "month", month_label(F.col("month")).alias("label"), "gross_commission",
                "net_commission", "net_payout", "office_revenue")
        .orderBy("advisor", "month")
    )


def revenue_by_advisor_category(lines: DataFrame) -> DataFrame:
    """The three sums per advisor and payout category, by advisor then payout descending."""
    return (
        lines.where(F.col("advisor").isNotNull())
        .groupBy(line_advisor(), payout_category())
        .agg(*three_sums())
        .orderBy("advisor", F.col("net_payout").desc(), "payout_category")
    )


DETAIL_AMOUNTS = ("gross_revenue", "net_revenue", "gross_commission", "payout_rate", "net_commission", "net_payout")


def revenue_detail(lines: DataFrame, n: int = 10_000) -> DataFrame:
    """Line-level listing, newest billing month first, then client; the first ``n`` lines."""
    blank = F.lit("")
    order = [F.col("reference_date").desc(), F.coalesce(F.col("client"), blank).asc(), "account_id",
             "revenue_date", "product", "asset", "revenue_type", *DETAIL_AMOUNTS]
    return lines.orderBy(*order).limit(n).select(
        F.date_format("revenue_date", "yyyy-MM-dd").alias("revenue_date"),
        F.col("account_id").cast("string").alias("account"),
        F.coalesce(F.col("client"), blank).alias("client"),
        F.coalesce(F.col("payout_category"), blank).alias("category"),
        *[F.coalesce(F.col(c), blank).alias(c) for c in ("product", "asset", "revenue_type")],
        *[round_money(F.coalesce(F.col(c), F.lit(0)), 4).alias(c) for c in DETAIL_AMOUNTS],
    )


def client_lines(lines: DataFrame, client: str | Column) -> DataFrame:
    """Lines of one client: the trimmed client text equals the trimmed argument exactly (case matters)."""
    if isinstance(client, str):
        client = client.strip()
        if not client:
            raise ValueError("a client name is required")
        target = F.lit(client)
    else:
        target = client
    return lines.where(strip_ws(F.col("client")) == target)


def busiest_client(revenue: DataFrame) -> Column:
    """The trimmed client text with the most lines over all history (ties: smallest), as a scalar."""
    c = strip_ws(F.col("client")).alias("client")
    top = (
        revenue.select(c)
        .where(F.col("client").isNotNull() & (F.col("client") != ""))
        .groupBy("client")
        .count()
        .orderBy(F.col("count").desc(), "client")
        .limit(1)
    )
    return top.select("client").scalar()
