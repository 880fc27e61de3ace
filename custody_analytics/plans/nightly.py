"""The nightly run: from landed custodian responses to each advisor's published priorities."""

from __future__ import annotations

from pyspark.sql import SparkSession

from custody_analytics.plans import loads, priorities, totals
from custody_analytics.sources.tables import Tables


def run_nightly_office(spark: SparkSession, landing_root: str, warehouse: str, documents: str, as_of=None) -> str:
    """Load positions, register new accounts, renew daily totals and publish the priorities; returns the documents' folder.

    Each step looks at what is stored, not at what an earlier step has just done, so a run that stopped
    anywhere is finished by starting it again: stored days are not loaded twice, totals are renewed for the days
    that lack them, and the documents of one day replace each other.
    """
    loads.run_daily_position_load(spark, landing_root, warehouse, as_of)
    positions = Tables(spark, warehouse).positions
    days = totals.stale_days(spark, positions, warehouse)
    if days is None or days:
        totals.refresh_account_totals(spark, positions, warehouse, days)
    return priorities.run_daily_advisor_priorities(spark, warehouse, documents, totals=warehouse)
