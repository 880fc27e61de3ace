"""Who was responsible for an account on any past day, and what follows from it.

Overrides hold for a span of days and may overlap. Days are the leaves of a binary tree: a span is the
union of at most two nodes of each level, and a day lies in one node of each level. The best override of
every node is an ordinary aggregate, so a lookup is an equality join, spans are never written out day by
day, and an account with very many overrides or lines is combined before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custody_analytics.functions.dates import as_date
from custody_analytics.functions.keys import canonical_account, numeric_account_id
from custody_analytics.functions.money import money, round_money
from custody_analytics.functions.text import person_name
from custody_analytics.operators.periods import with_nearest_date
from custody_analytics.operators.positions import counts_toward_auc

# The tree covers 2**17 days from this one, to the year 2258; later ends are taken as the last day.
FIRST_DAY = "1900-01-01"
LEVELS = 17


def _leaf(day: Column) -> Column:
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    return F.greatest(F.lit(0), F.least(number, F.lit(2**LEVELS - 1))) + 2**LEVELS


def span_nodes(start: Column, end: Column) -> Column:
    """The fewest tree nodes that together hold exactly the days from ``start`` to ``end``; null ends are open."""
    first, after = _leaf(start), F.coalesce(_leaf(end), F.lit(2**(LEVELS + 1) - 1)) + 1
    nodes = []
    for level in range(LEVELS + 1):
        left, right = F.shiftright(first - 1, level) + 1, F.shiftright(after, level)
        nodes.append(F.when((left < right) & (left % 2 == 1), left))
        nodes.append(F.when((left < right) & (right % 2 == 1), right - 1))
    return F.array_compact(F.array(*nodes))


def day_nodes(day: Column) -> Column:
    """Every tree node that holds ``day``."""
    return F.array(*[F.shiftright(_leaf(day), level) for level in range(LEVELS + 1)])


def advisors_on(questions: DataFrame, base: DataFrame, overrides: DataFrame) -> DataFrame:
    """``account_id, day, advisor`` for distinct pairs of ``account_id`` and ``day``.

    The override with the latest start wins, then the latest creation, then the smallest name. Without one
    it is the smallest name in the latest base month of the whole table that is not after the day. Names
    are given as ``person_name``; ``''`` if nobody is responsible.
    """
    order = F.struct(
        (-F.datediff("valid_from", F.lit(FIRST_DAY).cast("date"))).alias("start"),
        (-F.unix_micros("created_at")).alias("created"), person_name(F.col("advisor")).alias("name"))
    best = (
        overrides.select("account_id", span_nodes(F.col("valid_from"), F.col("valid_to")).alias("nodes"), order.alias("order"))
        .select("account_id", F.explode("nodes").alias("node"), "order")
        .groupBy("account_id", "node").agg(F.min("order").alias("order"))
    )
    asked = questions.join(overrides.select("account_id").distinct(), "account_id", "left_semi")
    overridden = (
        asked.select("account_id", "day", F.explode(day_nodes(F.col("day"))).alias("node"))
        .join(best, ["account_id", "node"]).groupBy("account_id", "day").agg(F.min("order").alias("_order"))
    )
    name = person_name(F.col("advisor"))
    named = base.where(name != "").groupBy("account_id", "month").agg(F.min(name).alias("_base"))
    dated = with_nearest_date(questions, "month", base, "month", "d <= day")
    return dated.join(named, ["account_id", "month"], "left").join(overridden, ["account_id", "day"], "left").select(
        "account_id", "day", F.coalesce(F.col("_order")["name"], "_base", F.lit("")).alias("advisor"))


def payout_attribution_audit(revenue: DataFrame, base: DataFrame, overrides: DataFrame) -> DataFrame:
    """Payouts written to someone other than the advisor responsible in the billing month.

    One row per month, account and paid advisor, with the number of lines and their net payout. Lines of
    accounts that nobody was responsible for are left out; reversals and repeated lines count.
    """
    paid = revenue.groupBy("account_id", F.col("reference_date").alias("day"), person_name(F.col("advisor")).alias("paid_advisor")).agg(
        F.count("*").alias("n_lines"), money(F.coalesce("net_payout", F.lit(0))).alias("net_payout"))
    asked = revenue.select("account_id", F.col("reference_date").alias("day")).distinct()
    responsible = advisors_on(asked, base, overrides).where("advisor <> ''")
    return paid.join(responsible, ["account_id", "day"]).where(F.col("advisor") != F.col("paid_advisor")).select(
        F.col("day").alias("reference_date"), "account_id", "paid_advisor", F.col("advisor").alias("responsible_advisor"),
        "n_lines", "net_payout")


def advisor_handovers(base: DataFrame, overrides: DataFrame, positions: DataFrame, start, as_of) -> DataFrame:
    """Every change of an account's responsible advisor after ``start`` and up to ``as_of``, with the assets that moved.

    An advisor can change only where an override begins or has ended, or where a base month begins, so only
    those days are compared with the day before. ``auc`` is the account's on the last stored day before.
    """
    edges = overrides.select("account_id", F.explode(F.array("valid_from", F.date_add("valid_to", 1))).alias("day"))
    accounts = base.select("account_id").union(overrides.select("account_id")).distinct()
    months = base.agg(F.collect_set("month")).scalar()
    days = edges.union(accounts.select("account_id", F.explode(months))).distinct().where(
        (F.col("day") > as_date(start)) & (F.col("day") <= as_date(as_of)))
    both = days.select("account_id", F.explode(F.array("day", F.date_sub("day", 1))).alias("day")).distinct()
    known = advisors_on(both, base, overrides)
    before = known.select("account_id", F.date_add("day", 1).alias("day"), F.col("advisor").alias("from_advisor"))
    moved = days.join(known, ["account_id", "day"]).join(before, ["account_id", "day"]).where("advisor <> from_advisor")
    moved = with_nearest_date(moved, "snapshot_date", positions, "snapshot_date", "d < day")
    held = positions.where(counts_toward_auc()).select(
        numeric_account_id(canonical_account("account_raw")).alias("account_id"), "snapshot_date", "gross_value")
    wanted = moved.select("account_id", "snapshot_date").distinct()
    auc = held.join(wanted, ["account_id", "snapshot_date"], "left_semi").groupBy("account_id", "snapshot_date").agg(F.sum("gross_value").alias("auc"))
    return moved.join(auc, ["account_id", "snapshot_date"], "left").select(
        "account_id", F.col("day").alias("changed_on"), "from_advisor", F.col("advisor").alias("to_advisor"),
        round_money(F.coalesce("auc", F.lit(0))).alias("auc"))
