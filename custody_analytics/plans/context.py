"""Shared inputs of the report plans: tables, the report date and the account dimensions."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from custody_analytics.functions.dates import as_date
from custody_analytics.operators import dimensions as dim
from custody_analytics.operators.periods import Period, filter_period, latest_date
from custody_analytics.operators.totals import TOTALS, as_positions
from custody_analytics.sources.tables import Tables, table_path


class ReportContext:
    """Tables under ``root`` plus the report date; dimensions are built once per plan."""

    def __init__(self, spark: SparkSession, root: str, as_of=None, scope: dim.Scope | None = None,
                 dimensions: str | None = None, totals: str | None = None):
        self.spark = spark
        self.root = root
        self.tables = Tables(spark, root)
        self._as_of = as_of
        self.scope = scope
        # A folder written by ``materialise_dimensions``: read the account dimensions instead of deriving
        # them from the full revenue history and the advisor tables in every report.
        self.dimensions = dimensions
        # A folder kept by ``refresh_account_totals``: reports that add up values per account read it.
        self.totals = totals

    @cached_property
    def balances(self) -> DataFrame:
        """Values per account, day and class: all positions, or the few rows of the stored daily totals."""
        if self.totals:
            return as_positions(self.spark.read.schema(TOTALS).parquet(table_path(self.totals, "account_totals")))
        return self.tables.positions

    @cached_property
    def as_of(self) -> Column:
        """The report date; by default the day of the latest stored snapshot."""
        if self._as_of is not None:
            return as_date(self._as_of)
        return latest_date(self.balances, "snapshot_date")

    def _stored(self, name: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(f"{self.dimensions.rstrip('/')}/{name}.parquet")

    @cached_property
    def names(self) -> DataFrame:
        """``account, client``: one client name per account."""
        if self.dimensions:
            return self._stored("account_clients", DIMENSION_SCHEMAS["account_clients"])
        return dim.client_by_account(self.tables.revenue)

    @cached_property
    def advisors(self) -> DataFrame:
        """``account, advisor``: the advisor map on the report date."""
        if self.dimensions:
            return self._stored("account_advisors", DIMENSION_SCHEMAS["account_advisors"])
        return dim.advisor_by_account(self.tables.advisor_base, self.tables.advisor_overrides, self.as_of)

    @cached_property
    def allowed(self) -> DataFrame | None:
        """Accounts the scope may see (through the advisor map, case ignored), or None for all."""
        return dim.allowed_accounts(self.advisors, self.scope)

    @cached_property
    def profiles(self) -> DataFrame:
        """``account, profile, extracted_on``: the latest investor profile per account."""
        if self.dimensions:
            return self._stored("account_profiles", DIMENSION_SCHEMAS["account_profiles"])
        return dim.latest_profile(self.tables.suitability)

    def revenue_in(self, period: Period | str = "12m") -> DataFrame:
        """Revenue lines of a period on ``reference_date`` (open above for presets)."""
        return filter_period(self.tables.revenue, "reference_date", period, self.as_of, "revenue")

    def positions_in(self, period: Period | str = "12m") -> DataFrame:
        """Position rows of a history period (closed at the report date)."""
        return filter_period(self.tables.positions, "snapshot_date", period, self.as_of, "history")


# Schemas of the materialised account dimensions, keyed by canonical account text.
DIMENSION_SCHEMAS = {
    "account_clients": "account string, client string",
    "account_advisors": "account string, advisor string",
    "account_profiles": "account string, profile string, extracted_on date",
}


def materialise_dimensions(spark: SparkSession, root: str, dest: str, as_of=None) -> dict[str, str]:
    """Write the account dimensions for a report date under ``dest`` (each table replaced wholly).

    Reports given ``dimensions=dest`` then join these small tables instead of scanning the whole revenue
    history for client names and rebuilding the advisor map. Run it once per business day, after the
    loads; returns the written paths.
    """
    ctx = ReportContext(spark, root, as_of)
    frames = {"account_clients": ctx.names, "account_advisors": ctx.advisors, "account_profiles": ctx.profiles}
    paths = {}
    for name, df in frames.items():
        path = f"{dest.rstrip('/')}/{name}.parquet"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths
