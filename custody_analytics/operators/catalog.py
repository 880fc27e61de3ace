"""Product catalogues: model portfolios, the bank-bond shelf, committee lists and manual products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custody_analytics.functions.dates import lenient_date
from custody_analytics.functions.keys import strip_ws
from custody_analytics.operators.records import is_privileged

COMMITTEE_FIELDS = "list_name string, item string"
MANUAL_PRODUCT_FIELDS = (
    "name string, kind string, issuer string, yield_text string, rate_index string, minimum string, "
    "liquidity string, term_months string, maturity_date string, risk string, description string, link string"
)
_OPTIONAL_TEXT = ["name", "kind", "issuer", "yield_text", "rate_index", "liquidity", "risk", "description", "link"]


def committee_picks(changes: DataFrame) -> DataFrame:
    """``list_name, items``: per list the sorted set of items whose latest change was an ``add``.

    The latest change per (list, item) decides; a list whose items were all removed has an empty array.
    Lists are committee-sized, so each collects into one bounded array.
    """
    f = F.from_json(F.col("fields"), COMMITTEE_FIELDS)
    picks = changes.where(F.col("entity") == "committee_pick").select(
        f["list_name"].alias("list_name"), f["item"].alias("item"), "seq", "op")
    last = picks.groupBy("list_name", "item").agg(F.max_by("op", "seq").alias("op"))
    return last.groupBy("list_name").agg(
        F.array_sort(F.collect_set(F.when(F.col("op") == "add", F.col("item")))).alias("items")
    ).orderBy("list_name")


def manual_product_catalog(changes: DataFrame) -> DataFrame:
    """Manually registered products that are live, with cleaned fields.

    Only changes by admins and the back office count. A product lives from its first ``create`` after its
    last ``delete``, which also sets its fields; a later ``create`` changes nothing.
    """
    rows = changes.where((F.col("entity") == "manual_product") & is_privileged())
    deleted = rows.where("op = 'delete'").groupBy("record_key").agg(F.max("seq").alias("_deleted"))
    creates = rows.where("op = 'create'").join(deleted, "record_key", "left").where("_deleted is null or seq > _deleted")
    live = creates.groupBy("record_key").agg(F.min("seq").alias("seq"))
    first = rows.join(live, ["record_key", "seq"])
    f = F.from_json(F.col("fields"), MANUAL_PRODUCT_FIELDS)
    minimum = F.regexp_replace(f["minimum"], ",", ".").try_cast("decimal(20,6)")
    term = strip_ws(f["term_months"])
    return first.select(
        F.col("record_key").alias("product_id"),
        *[F.when(f[c] != "", f[c]).alias(c) for c in ("name", "kind", "issuer", "yield_text", "rate_index")],
        minimum.alias("minimum"),
        F.when(f["liquidity"] != "", f["liquidity"]).alias("liquidity"),
        F.when(term.rlike(r"^[0-9]+$"), term.try_cast("int")).alias("term_months"),
        lenient_date(f["maturity_date"]).alias("maturity_date"),
        *[F.when(f[c] != "", f[c]).alias(c) for c in ("risk", "description", "link")],
        F.col("actor_uid").alias("created_by"), F.col("changed_at").alias("created_at"),
    ).orderBy("product_id")
