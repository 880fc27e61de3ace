"""Past responsibility for accounts: payouts to the wrong advisor, and accounts that changed hands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custody_analytics.operators import attribution
from custody_analytics.plans.context import ReportContext


def payout_attribution_audit(spark: SparkSession, root: str) -> DataFrame:
    """Payouts written to someone other than the advisor responsible for the account in that billing month."""
    t = ReportContext(spark, root).tables
    return attribution.payout_attribution_audit(t.revenue, t.advisor_base, t.advisor_overrides)


def advisor_handovers(spark: SparkSession, root: str, start="2025-06-01", as_of=None) -> DataFrame:
    """Every change of an account's responsible advisor since ``start``, with the assets that moved."""
    ctx = ReportContext(spark, root, as_of)
    t = ctx.tables
    return attribution.advisor_handovers(t.advisor_base, t.advisor_overrides, t.positions, start, ctx.as_of)
