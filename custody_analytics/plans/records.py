"""Catalogues, record folds of the change log, and masked demo copies."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custody_analytics.operators import catalog, masking, records
from custody_analytics.operators.dimensions import Scope, scope_records
from custody_analytics.operators import exports as catalog_exports
from custody_analytics.session import fresh_dir
from custody_analytics.sinks.versions import publish, read_published
from custody_analytics.sinks.writers import export_csv
from custody_analytics.sources.tables import Tables, table_path

DEMO_SALT = "demo"


def committee_picks(spark: SparkSession, root: str) -> DataFrame:
    """The committee's current lists: a sorted set of portfolios and one of fixed-income ids."""
    return catalog.committee_picks(Tables(spark, root).change_log)


def manual_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Manually registered products that are live, with cleaned fields."""
    return catalog.manual_product_catalog(Tables(spark, root).change_log)


def apply_override_changes(spark: SparkSession, root: str) -> DataFrame:
    """The override table after the logged privileged inserts and deletes."""
    t = Tables(spark, root)
    return records.apply_override_changes(t.advisor_overrides, t.change_log)[0]


def apply_lead_changes(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """Current leads after the change log, ownership enforced; an advisor sees their own leads."""
    return scope_records(records.apply_lead_changes(Tables(spark, root).change_log)[0], scope)


def contact_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per live lead: accepted contacts, last contact written and next follow-up."""
    return records.contact_rollup(Tables(spark, root).change_log)[0]


def contact_history(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """Accepted contacts of live leads, newest contact date first; an advisor sees only their own leads."""
    t = Tables(spark, root)
    history = records.contact_rollup(t.change_log)[2]
    if scope is None or scope.role in ("admin", "backoffice"):
        return history
    owned = scope_records(records.apply_lead_changes(t.change_log)[0], scope).select("lead_id")
    return history.join(owned, "lead_id", "left_semi")


def ticket_status(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """Current support tickets with their latest privileged status; an advisor sees their own tickets."""
    return scope_records(records.ticket_status(Tables(spark, root).change_log), scope)


def approval_register(spark: SparkSession, root: str, scope: Scope | None = None) -> DataFrame:
    """Current client approvals after patches, replies and deletions; an advisor sees their own."""
    return scope_records(records.approval_register(Tables(spark, root).change_log)[0], scope)


def masked_history_copy(spark: SparkSession, root: str, salt: str = DEMO_SALT) -> DataFrame:
    """The revenue history with masked accounts, names and amounts."""
    return masking.apply_policy(Tables(spark, root).revenue, masking.DEFAULT_POLICIES["revenue"], salt)


def masked_positions_copy(spark: SparkSession, root: str, salt: str = DEMO_SALT) -> DataFrame:
    """The position history with masked account text and scaled values."""
    return masking.apply_policy(Tables(spark, root).positions, masking.DEFAULT_POLICIES["positions"], salt)


def run_masked_copy(spark: SparkSession, root: str, dest: str, salt: str = DEMO_SALT,
                    policies: dict | None = None) -> dict[str, str]:
    """Write masked copies of the policy tables under ``dest``, replacing each destination wholly.

    Returns what became of each table: ``written``, or ``missing`` or ``empty`` for sources that were
    skipped. Any other error ends the job, so that a passing fault of the storage drops no table.
    """
    done = {}
    t = Tables(spark, root)
    for name, policy in (policies or masking.DEFAULT_POLICIES).items():
        try:
            src = getattr(t, name)
            if src.isEmpty():
                done[name] = "empty"
                continue
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            done[name] = "missing"
            continue
        masking.apply_policy(src, policy, salt).write.mode("overwrite").parquet(table_path(dest, name))
        done[name] = "written"
    return done


def run_override_changes(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Write the folded override table to a new version folder ``dest``; returns the rejected changes."""
    t = Tables(spark, root)
    folded, rejected = records.apply_override_changes(t.advisor_overrides, t.change_log)
    folded.write.mode("errorifexists").parquet(dest)
    return rejected


def run_record_changes(spark: SparkSession, root: str, dest: str) -> None:
    """Store live leads, accepted contacts, live approvals and refused changes as one version under ``dest``.

    The version is named by the last change of the log. All four tables become visible together, so a stopped
    run leaves the earlier version readable, and a rerun of the same log ends in the same tables.
    """
    log = Tables(spark, root).change_log
    last = log.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    publish(spark, {
        "leads": records.apply_lead_changes(log)[0],
        "contacts": records.accepted_contacts(log),
        "approvals": records.approval_register(log)[0],
        "refused": records.refused_changes(log),
    }, dest, f"{last:020d}")


def record_change_load(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Store the logged edits of leads, contacts and approvals; returns the refused ones with their reason."""
    dest = dest or fresh_dir(spark, "records")
    run_record_changes(spark, root, dest)
    return read_published(spark, dest, "refused")


def override_export(spark: SparkSession, root: str) -> DataFrame:
    """All overrides as a dated back-office list, newest start first (``dd/MM/yyyy`` dates)."""
    return catalog_exports.override_list(Tables(spark, root).advisor_overrides, style="export")


def run_override_export(spark: SparkSession, root: str, dest: str) -> str:
    """Write the override list as one CSV file with a header row, in list order."""
    return export_csv(override_export(spark, root), dest)
