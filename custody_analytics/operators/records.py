"""Folds of the application change log into current records.

The log holds ``(seq, entity, op, record_key, actor_uid, actor_role, changed_at, fields)``; ``fields`` is the
JSON of the values a change sets. Replaying a record's changes one by one is expressed with aggregates
(arg-max per field), aggregates joined back, and a two-level ordered scan for the running owner, so every
record folds in parallel and even one very busy record is split across tasks.

Ownership never depends on rejected changes: only a record's creation and privileged changes move its
owner, and privileged changes are always accepted. The owner before each change is therefore a running
"last non-null" over the privileged owner changes, and acceptance follows from it without iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custody_analytics.functions.dates import lenient_date
from custody_analytics.functions.keys import strip_ws
from custody_analytics.operators.ingest import sheet_amount

PRIVILEGED = ("admin", "backoffice")
# Accepted values of support tickets (exact text).
TICKET_KINDS = ["Melhoria", "Bug", "Dúvida"]
TICKET_PRIORITIES = ["Baixa", "Média", "Alta"]
TICKET_STATUSES = ["Aberto", "Em análise", "Concluído"]
TICKET_INITIAL_STATUS = "Aberto"


def is_privileged(role: Column | None = None) -> Column:
    """True for the roles that may change any record (admin, back office)."""
    return (F.col("actor_role") if role is None else role).isin(*PRIVILEGED)


# Span of sequence numbers folded by one task when a record's log is scanned in order.
SEQ_CHUNK = 1_000_000


def with_last_before(events: DataFrame, key: str, value: str, out: str, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among earlier rows (smaller ``seq``) of the same ``key``.

    A two-level scan, so that one key's log never lands in a single task: rows are cut into
    ``(key, seq // chunk)`` partitions and scanned locally; each chunk's last value is then carried into
    the following chunks by a scan over the per-chunk summaries, which hold one row per chunk.
    """
    e = events.withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk)))
    local = Window.partitionBy(key, "_chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    e = e.withColumn("_local", F.last(value, ignorenulls=True).over(local))
    per_chunk = e.groupBy(key, "_chunk").agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col("seq"))).alias("_chunk_last"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(key, "_chunk", F.last("_chunk_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (e.join(carry, [key, "_chunk"], "left")
            .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
            .drop("_chunk", "_local", "_carry"))


def owned_changes(changes: DataFrame, owner_field: str | None = "owner_uid", chunk: int = SEQ_CHUNK) -> DataFrame:
    """Annotate each change of an owned record with ``owner_before``, ``accepted`` and ``reason``.

    Changes before the first create are ignored (not accepted), as is any later create of the same key.
    A later change is accepted from the current owner or a privileged role. Every change after the first
    accepted delete is refused; that delete is the record's last accepted change.

    Per-record minimums are aggregates joined back (adaptive execution splits a skewed record), and the
    running owner uses ``with_last_before``, so no step needs one record's whole log in one task.
    """
    creates = changes.groupBy("record_key").agg(F.min(F.when(F.col("op") == "create", F.col("seq"))).alias("_first_create"))
    c = changes.join(creates, "record_key", "left")
    if owner_field is not None:
        set_owner = F.get_json_object(F.col("fields"), f"$.{owner_field}")
        owner_change = F.when(F.col("seq") == F.col("_first_create"), F.col("actor_uid")).when(
            (F.col("op") == "update") & is_privileged() & set_owner.isNotNull(), set_owner)
    else:
        owner_change = F.when(F.col("seq") == F.col("_first_create"), F.col("actor_uid"))
    c = with_last_before(c.withColumn("_owner_change", owner_change), "record_key", "_owner_change", "owner_before",
                         chunk)
    started = F.col("_first_create").isNotNull() & (F.col("seq") >= F.col("_first_create"))
    is_first_create = F.col("seq") == F.col("_first_create")
    # Only the first create starts a record; a later create for the same key is refused.
    allowed = is_privileged() | (F.col("actor_uid") == F.col("owner_before"))
    c = c.withColumn("_ok", started & (is_first_create | ((F.col("op") != "create") & allowed)))
    deletes = c.groupBy("record_key").agg(
        F.min(F.when(F.col("_ok") & (F.col("op") == "delete"), F.col("seq"))).alias("_first_delete"))
    c = c.join(deletes, "record_key", "left")
    before_delete = F.col("_first_delete").isNull() | (F.col("seq") <= F.col("_first_delete"))
    return c.withColumn("accepted", F.col("_ok") & before_delete).withColumn(
        "reason", F.when(~F.col("accepted"), F.when(~started, "no_record").when(~before_delete, "deleted")
                         .when(F.col("op") == "create", "exists").otherwise("not_owner"))
    )


def _with_fields(df: DataFrame) -> DataFrame:
    """Parse ``fields`` once into a variant, so numbers keep their decimal text (no ``1.5E7`` rendering)."""
    return df.withColumn("_fv", F.try_parse_json(F.col("fields")))


def _field(field: str) -> Column:
    """A changed field as text: strings as given, numbers in plain decimal notation, null when absent."""
    return F.try_variant_get(F.col("_fv"), f"$.{field}", "string")


def _last_set(field: str) -> Column:
    """The last non-null value a record's accepted creates and updates gave to ``field``."""
    v = _field(field)
    sets = F.col("op").isin("create", "update")
    return F.max_by(v, F.when(sets & v.isNotNull(), F.col("seq"))).alias(field)


LEAD_FIELDS = ["name", "status", "ranking", "temperature", "notes", "total_auc", "custody_auc"]


def apply_lead_changes(changes: DataFrame, chunk: int = SEQ_CHUNK) -> tuple[DataFrame, DataFrame]:
    """(leads, rejected): current leads after ownership checks, and the refused changes with a reason."""
    c = owned_changes(changes.where(F.col("entity") == "lead"), chunk=chunk)
    acc = _with_fields(c.where("accepted"))
    leads = acc.groupBy("record_key").agg(
        F.max_by("_owner_change", F.when(F.col("_owner_change").isNotNull(), F.col("seq"))).alias("owner_uid"),
        *[_last_set(f) for f in LEAD_FIELDS],
        F.min(F.when(F.col("op") == "create", F.col("changed_at"))).alias("created_at"),
        F.max_by("changed_at", "seq").alias("updated_at"),
        F.max(F.when(F.col("op") == "delete", 1)).alias("_deleted"),
    ).where(F.col("_deleted").isNull())
    total, custody = sheet_amount(F.col("total_auc")), sheet_amount(F.col("custody_auc"))
    out = leads.select(
        F.col("record_key").alias("lead_id"), "owner_uid", "name", "status", "ranking", "temperature", "notes",
        total.alias("total_auc"), custody.alias("custody_auc"),
        (F.coalesce(total, F.lit(0.0)) - F.coalesce(custody, F.lit(0.0))).alias("potential_auc"),
        "created_at", "updated_at",
    )
    rejected = c.where(~F.col("accepted")).select("seq", "record_key", "op", "actor_uid", "reason")
    return out, rejected


def contact_changes(changes: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Every logged contact with ``accepted`` and ``live_at``, and ``_deleted`` for leads that were deleted later.

    A contact is accepted when, at its position in the log, its lead exists, is not deleted and the
    contact's author owns the lead or is privileged.
    """
    leads = owned_changes(changes.where(F.col("entity") == "lead"), chunk=chunk)
    spans = leads.groupBy("record_key").agg(
        F.first("_first_create").alias("_created"), F.first("_first_delete").alias("_deleted"))
    owners = leads.where(F.col("_owner_change").isNotNull()).select(
        F.col("record_key").alias("lead_id"), "seq", F.col("_owner_change").alias("_owner"),
        F.lit(None).cast("string").alias("_contact"))
    f = F.from_json(F.col("fields"), "lead_id string, contact_date string, next_follow_up string")
    contacts = changes.where((F.col("entity") == "contact") & (F.col("op") == "create")).select(
        f["lead_id"].alias("lead_id"), "seq", F.lit(None).cast("string").alias("_owner"),
        F.col("record_key").alias("_contact"), "actor_uid", "actor_role", f["contact_date"].alias("contact_date"),
        f["next_follow_up"].alias("next_follow_up"))
    timeline = owners.unionByName(contacts, allowMissingColumns=True)
    timeline = with_last_before(timeline, "lead_id", "_owner", "owner_at", chunk)
    cts = timeline.where(F.col("_contact").isNotNull()).join(
        spans.withColumnRenamed("record_key", "lead_id"), "lead_id", "left")
    live_at = F.col("_created").isNotNull() & (F.col("seq") > F.col("_created")) & (
        F.col("_deleted").isNull() | (F.col("seq") < F.col("_deleted")))
    allowed = is_privileged() | (F.col("actor_uid") == F.col("owner_at"))
    return cts.withColumn("live_at", F.coalesce(live_at, F.lit(False))).withColumn("accepted", F.coalesce(live_at & allowed, F.lit(False)))


def contact_rollup(changes: DataFrame, chunk: int = SEQ_CHUNK) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rollup, rejected, history): per live lead its accepted contacts, last contact written and next
    follow-up; the refused contacts; and each live lead's accepted contacts, newest contact date first.
    """
    cts = contact_changes(changes, chunk)
    follow = F.when(F.col("next_follow_up") != "", F.col("next_follow_up"))
    live = cts.where(F.col("accepted") & F.col("_deleted").isNull())
    rollup = (
        live
        .groupBy("lead_id")
        .agg(
            F.count(F.lit(1)).alias("n_contacts"),
            F.max_by("contact_date", "seq").alias("_last"),
            F.max_by(follow, F.when(follow.isNotNull(), F.col("seq"))).alias("_next"),
        )
        .select("lead_id", "n_contacts", lenient_date(F.col("_last")).alias("last_contact"),
                lenient_date(F.col("_next")).alias("next_follow_up"))
    )
    rejected = cts.where(~F.col("accepted")).select(
        "seq", F.col("_contact").alias("contact_id"), "lead_id",
        F.when(~F.col("live_at"), "no_live_lead").otherwise("not_owner").alias("reason"))
    history = live.select(
        "lead_id", F.col("_contact").alias("contact_id"), "seq", lenient_date(F.col("contact_date")).alias("contact_date"),
        lenient_date(F.col("next_follow_up")).alias("next_follow_up"), F.col("actor_uid").alias("author"),
    ).orderBy("lead_id", F.col("contact_date").desc_nulls_last(), F.col("seq").desc())
    return rollup, rejected, history


def accepted_contacts(changes: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Accepted contacts of all leads, as they are stored."""
    return contact_changes(changes, chunk).where("accepted").select(
        F.col("_contact").alias("contact_id"), "lead_id", "seq", lenient_date(F.col("contact_date")).alias("contact_date"),
        lenient_date(F.col("next_follow_up")).alias("next_follow_up"), F.col("actor_uid").alias("author"))


def refused_changes(changes: DataFrame, chunk: int = SEQ_CHUNK) -> DataFrame:
    """Every refused change of leads, contacts and approvals, with the first reason that applies.

    ``exists``: the record was created before, even if it was deleted since. ``not_found``: the record, or
    the contact's lead, was not created yet or is deleted. ``forbidden``: the author neither owns the record
    nor is privileged.
    """
    columns = ["seq", "entity", "op", "record_key", "actor_uid"]
    reasons = F.when(F.col("op") == "create", "exists").when(F.col("reason") == "not_owner", "forbidden").otherwise("not_found")
    owned = [owned_changes(changes.where(F.col("entity") == entity), owner_field, chunk).where("not accepted").select(*columns, reasons.alias("reason"))
             for entity, owner_field in (("lead", "owner_uid"), ("approval", None))]
    contacts = contact_changes(changes, chunk).where("not accepted").select(
        "seq", F.lit("contact").alias("entity"), F.lit("create").alias("op"), F.col("_contact").alias("record_key"), "actor_uid",
        F.when(F.col("live_at"), "forbidden").otherwise("not_found").alias("reason"))
    return owned[0].unionByName(owned[1]).unionByName(contacts)


def ticket_status(changes: DataFrame) -> DataFrame:
    """Valid tickets with their latest status set by a privileged user (``Aberto`` until then)."""
    t = changes.where(F.col("entity") == "ticket")
    f = F.from_json(F.col("fields"), "title string, kind string, priority string, description string, status string")
    t = t.select("record_key", "seq", "op", "actor_uid", "actor_role", "changed_at", f.alias("f"))
    valid_create = (F.col("op") == "create") & F.col("f.kind").isin(*TICKET_KINDS) & F.col("f.priority").isin(
        *TICKET_PRIORITIES)
    status_set = (F.col("op") == "set_status") & is_privileged() & F.col("f.status").isin(*TICKET_STATUSES)
    per = t.groupBy("record_key").agg(
        F.min_by("f", F.when(valid_create, F.col("seq"))).alias("_f"),
        F.min_by("actor_uid", F.when(valid_create, F.col("seq"))).alias("owner_uid"),
        F.min_by("changed_at", F.when(valid_create, F.col("seq"))).alias("created_at"),
        F.max_by("f.status", F.when(status_set, F.col("seq"))).alias("_status"),
        F.min(F.when(valid_create, F.col("seq"))).alias("_created"),
    ).where(F.col("_created").isNotNull())
    return per.select(
        F.col("record_key").alias("ticket_id"), strip_ws(F.col("_f.title")).alias("title"),
        F.col("_f.kind").alias("kind"), F.col("_f.priority").alias("priority"),
        strip_ws(F.col("_f.description")).alias("description"),
        F.coalesce(F.col("_status"), F.lit(TICKET_INITIAL_STATUS)).alias("status"), "owner_uid", "created_at",
    ).orderBy(F.col("created_at").desc(), "ticket_id")


APPROVAL_FIELDS = ["client", "client_email", "kind", "valid_from", "valid_to", "note"]


def approval_register(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(approvals, rejected): live client approvals after patches, reply changes and deletions."""
    c = owned_changes(changes.where(F.col("entity") == "approval"), owner_field=None)
    acc = _with_fields(c.where("accepted"))
    reply_op = F.col("op").isin("attach_reply", "detach_reply")
    attached = F.col("op") == "attach_reply"
    reply = F.struct(
        F.when(attached, _field("reply_name")).alias("name"),
        F.when(attached, _field("reply_date")).alias("date"),
    )
    per = acc.groupBy("record_key").agg(
        F.min_by("actor_uid", F.when(F.col("op") == "create", F.col("seq"))).alias("owner_uid"),
        *[_last_set(fl) for fl in APPROVAL_FIELDS],
        F.max_by(reply, F.when(reply_op, F.col("seq"))).alias("_reply"),
        F.min(F.when(F.col("op") == "create", F.col("changed_at"))).alias("created_at"),
        F.max_by("changed_at", "seq").alias("updated_at"),
        F.max(F.when(F.col("op") == "delete", 1)).alias("_deleted"),
    ).where(F.col("_deleted").isNull())
    out = per.select(
        F.col("record_key").alias("approval_id"), "client", "client_email", "kind",
        lenient_date(F.col("valid_from")).alias("valid_from"), lenient_date(F.col("valid_to")).alias("valid_to"),
        "note", "owner_uid", F.col("_reply.name").alias("reply_name"),
        lenient_date(F.col("_reply.date")).alias("reply_date"), "created_at", "updated_at",
    ).orderBy("valid_to", "approval_id")
    rejected = c.where(~F.col("accepted")).select("seq", "record_key", "op", "actor_uid", "reason")
    return out, rejected


OVERRIDE_FIELDS = "account_id bigint, advisor string, valid_from string, valid_to string, reason string"


def apply_override_changes(overrides: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(overrides, rejected): the override table after privileged inserts and deletes, in log order.

    Existing rows precede every change. A delete removes every row present at that point with the same
    account and start date; rows inserted later survive. No overlap check is made.
    """
    log = changes.where(F.col("entity") == "override")
    f = F.from_json(F.col("fields"), OVERRIDE_FIELDS)
    log = log.select("seq", "op", "actor_uid", "actor_role", "changed_at", f.alias("f"))
    ok = log.where(is_privileged())
    rejected = log.where(~is_privileged()).select("seq", "op", "actor_uid", F.lit("not_privileged").alias("reason"))
    inserts = ok.where(F.col("op") == "insert").select(
        F.col("f.account_id").alias("account_id"), F.col("f.advisor").alias("advisor"),
        lenient_date(F.col("f.valid_from")).alias("valid_from"), lenient_date(F.col("f.valid_to")).alias("valid_to"),
        F.col("f.reason").alias("reason"), F.col("changed_at").alias("created_at"),
        F.col("actor_uid").alias("created_by"), "seq",
    )
    rows = overrides.withColumn("seq", F.lit(None).cast("bigint")).unionByName(inserts)
    deletes = ok.where(F.col("op") == "delete").groupBy(
        F.col("f.account_id").alias("account_id"), lenient_date(F.col("f.valid_from")).alias("valid_from")
    ).agg(F.max("seq").alias("_last_delete"))
    kept = rows.join(deletes, ["account_id", "valid_from"], "left").where(
        F.col("_last_delete").isNull() | (F.col("seq").isNotNull() & (F.col("seq") > F.col("_last_delete")))
    )
    return kept.select("account_id", "advisor", "valid_from", "valid_to", "reason", "created_at", "created_by"), rejected
