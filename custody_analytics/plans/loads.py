"""Loads of landed custodian responses and uploaded sheets, as queries and as runnable jobs.

The query functions return what a load would store or report, without writing. The ``run_*`` jobs
write to a warehouse folder: day partitions are replaced, registries only grow, folds go to new
versions. Each job is safe to rerun after a stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custody_analytics import schemas
from custody_analytics.functions.dates import as_date
from custody_analytics.functions.keys import canonical_account, strip_ws
from custody_analytics.operators import ingest, masking
from custody_analytics.operators.periods import latest_date, latest_snapshot
from custody_analytics.session import fresh_dir, shared_root
from custody_analytics.sinks.writers import append_new, write_snapshots
from custody_analytics.sources.landing import landing_manifest as _manifest
from custody_analytics.sources.tables import Tables, scan_table, table_path

# First day of the stored position history; gap listings start here.
HISTORY_START = "2025-05-01"


def _responses(tables: Tables, endpoint: str) -> DataFrame:
    return tables.landed_responses.where(F.col("endpoint") == endpoint)


def _load_day(tables: Tables, as_of) -> Column:
    """The load date: given, or the newest day requested among landed position responses."""
    if as_of is not None:
        return as_date(as_of)
    return latest_date(_responses(tables, "positions"), "request_date")


def _stored_days(positions: DataFrame) -> DataFrame:
    return positions.select("snapshot_date").distinct()


def daily_position_load(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Outcome of every landed position response: skipped, superseded, rejected (with reason) or loaded."""
    t = Tables(spark, root)
    return ingest.position_outcomes(_responses(t, "positions"), _stored_days(t.positions), _load_day(t, as_of))


def flatten_positions(spark: SparkSession, root: str) -> DataFrame:
    """Position rows of every accepted landed response (latest per account and day), dated by request."""
    t = Tables(spark, root)
    return ingest.flatten_positions(ingest.latest_position_responses(_responses(t, "positions")))


def position_day_gaps(spark: SparkSession, root: str, start=HISTORY_START, as_of=None) -> DataFrame:
    """Account and weekday pairs a position load must request (weekdays without any stored snapshot).

    The account list is the trimmed account text on the latest snapshot.
    """
    t = Tables(spark, root)
    accounts = latest_snapshot(t.positions).select(strip_ws(F.col("account_raw")).alias("account_raw")).distinct()
    return ingest.missing_snapshots(accounts, _stored_days(t.positions), start, _load_day(t, as_of))


def first_seen_rows(positions: DataFrame, first_seen: DataFrame) -> DataFrame:
    """Rows to append to the first-seen registry: unregistered accounts with their earliest day."""
    firsts = positions.groupBy(canonical_account(F.col("account_raw")).alias("account")).agg(
        F.min("snapshot_date").alias("first_seen_date"))
    registered = first_seen.where(F.col("account").isNotNull()).select("account")
    return firsts.join(registered, "account", "left_anti")


def first_seen_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Accounts missing from the first-seen registry with their first snapshot day."""
    t = Tables(spark, root)
    return first_seen_rows(t.positions, t.first_seen)


def weekly_suitability_load(spark: SparkSession, root: str) -> DataFrame:
    """Suitability rows of the accepted landed responses, one per account and extraction day."""
    accepted, _ = ingest.split_suitability(_responses(Tables(spark, root), "suitability"))
    return ingest.flatten_suitability(accepted)


def model_allocations_load(spark: SparkSession, root: str) -> DataFrame:
    """Model-portfolio allocation rows of the landed responses."""
    resp = ingest.latest_array_responses(_responses(Tables(spark, root), "allocations"))
    return ingest.flatten_allocations(resp)


def model_fundamentals_load(spark: SparkSession, root: str) -> DataFrame:
    """Model-portfolio fundamentals rows of the landed responses."""
    resp = ingest.latest_array_responses(_responses(Tables(spark, root), "fundamentals"))
    return ingest.flatten_fundamentals(resp)


def current_allocations(spark: SparkSession, root: str) -> DataFrame:
    """The latest extraction of model-portfolio allocations, by portfolio and weight."""
    rows = model_allocations_load(spark, root)
    return latest_snapshot(rows, "extracted_on").orderBy("portfolio", F.col("weight").desc(), "ticker")


def current_fundamentals(spark: SparkSession, root: str) -> DataFrame:
    """The latest extraction of model-portfolio fundamentals, by portfolio and company."""
    rows = model_fundamentals_load(spark, root)
    return latest_snapshot(rows, "extracted_on").drop("extracted_on").orderBy("portfolio", "company")


def current_fixed_income(spark: SparkSession, root: str) -> DataFrame:
    """The bank-bond shelf of the latest weekly extraction."""
    offers = Tables(spark, root).fixed_income_offers
    return latest_snapshot(offers, "extracted_on").orderBy("product_name", "risk_level", F.col("tax_value").desc())


def lead_sheet_import(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Validated prospect-sheet lines with outcome, first error and parsed amounts.

    ``fmt='csv'`` reads uploaded sheets saved as ``lead_sheet.csv`` (with a header row) under ``root``.
    """
    sheet = Tables(spark, root).lead_sheet if fmt == "parquet" else scan_table(spark, root, "lead_sheet", fmt)
    out = ingest.import_leads(sheet)
    return out.select("upload_id", "line_no", "outcome", "error", "owner_uid", "name", "ranking", "temperature",
                      "total_auc", "custody_auc", "potential_auc")


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Files landed under ``root`` with name, size in kilobytes and modification time."""
    return _manifest(spark, root)


# ── Jobs that write ─────────────────────────────────────────────────────────


def run_daily_position_load(spark: SparkSession, landing_root: str, warehouse: str, as_of=None,
                            mask_salt: str | None = None) -> dict[str, DataFrame]:
    """Load landed position responses into the warehouse.

    1. Decide each response's outcome against the days already stored in ``warehouse/positions``.
    2. Quarantine rejected responses (account, day, reason) under ``warehouse/position_rejects``.
    3. Flatten loaded bodies and replace only those days in ``warehouse/positions`` (masked with the demo
       positions policy when ``mask_salt`` is given, for a pseudonymised tenant).
    4. Append newly seen accounts to ``warehouse/first_seen``.

    Every step is idempotent, so a rerun after a stop yields the same tables.
    """
    landing = Tables(spark, landing_root)
    stored = Tables(spark, warehouse)
    responses = _responses(landing, "positions")
    shared_root(spark)
    states = ingest.response_states(responses, _stored_days(stored.positions), _load_day(landing, as_of)).checkpoint(eager=True)
    # Every body is parsed once: what was read gives the outcomes and the rows.
    read = ingest.read_open_responses(responses, states)
    path = fresh_dir(spark, "read-responses")
    read.write.parquet(path)
    read = spark.read.schema(read.schema).parquet(path)
    outcomes = ingest.outcomes_of(states, read)
    rejects = outcomes.where(F.col("outcome") == "rejected").select("response_id", "account", "request_date",
                                                                     "reason")
    write_snapshots(rejects, table_path(warehouse, "position_rejects"), "request_date")
    loaded = ingest.stored_rows(read)
    if mask_salt is not None:
        loaded = masking.apply_policy(loaded, masking.DEFAULT_POLICIES["positions"], mask_salt)
    write_snapshots(loaded, table_path(warehouse, "positions"), "snapshot_date")
    appended = append_new(spark, first_seen_rows(Tables(spark, warehouse).positions, stored.first_seen),
                          table_path(warehouse, "first_seen"), "account", schemas.FIRST_SEEN)
    return {"outcomes": outcomes, "rejects": rejects, "appended": appended}


def run_first_seen_refresh(spark: SparkSession, warehouse: str) -> DataFrame:
    """Append unregistered accounts to ``warehouse/first_seen``; existing rows are never rewritten."""
    t = Tables(spark, warehouse)
    return append_new(spark, first_seen_rows(t.positions, t.first_seen), table_path(warehouse, "first_seen"),
                      "account", schemas.FIRST_SEEN)


def run_weekly_suitability_load(spark: SparkSession, landing_root: str, warehouse: str) -> DataFrame:
    """Replace the extraction days of ``warehouse/suitability``; returns the rejected responses by account."""
    accepted, rejected = ingest.split_suitability(_responses(Tables(spark, landing_root), "suitability"))
    write_snapshots(ingest.flatten_suitability(accepted), table_path(warehouse, "suitability"), "extracted_on")
    return rejected


def run_model_portfolio_load(spark: SparkSession, landing_root: str, warehouse: str) -> None:
    """Replace the extraction days of ``warehouse/model_allocations`` and ``warehouse/model_fundamentals``."""
    write_snapshots(model_allocations_load(spark, landing_root), table_path(warehouse, "model_allocations"),
                    "extracted_on")
    write_snapshots(model_fundamentals_load(spark, landing_root), table_path(warehouse, "model_fundamentals"),
                    "extracted_on")


def run_lead_sheet_import(spark: SparkSession, landing_root: str, warehouse: str, imported_at) -> DataFrame:
    """Store accepted sheet lines as leads owned by the uploader; returns rejected lines with their error.

    A line that is stored already is not stored again, so a sheet may be imported twice.
    """
    shared_root(spark)
    imported = ingest.import_leads(Tables(spark, landing_root).lead_sheet).checkpoint(eager=True)
    leads = ingest.leads_from_sheet(imported, imported_at)
    append_new(spark, leads, table_path(warehouse, "sheet_leads"), "lead_id", leads.schema)
    return imported.where(F.col("outcome") == "rejected").select("upload_id", "line_no", "error")
