"""Daily totals per account, and what can be told from them without reading holdings again."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custody_analytics.functions.dates import as_date
from custody_analytics.functions.money import round_money
from custody_analytics.operators.positions import CASH, counts_toward_auc, with_account

WIDE = "decimal(38,6)"
TOTALS = f"account string, auc {WIDE}, cash {WIDE}, n_rows bigint, n_counted bigint, snapshot_date date"
SKETCHES = "accounts binary, snapshot_date date"
# Base-2 logarithm of a sketch's size: a standard error of 0.8 %.
SKETCH_BITS = 14


def account_totals(positions: DataFrame) -> DataFrame:
    """One row per account and day: AuC, cash, all rows and those that count toward AuC; unrounded, 0 where none."""
    zero = F.lit(0).cast(WIDE)
    return with_account(positions).groupBy("account", "snapshot_date").agg(
        F.coalesce(F.sum(F.when(counts_toward_auc(), F.col("gross_value"))).cast(WIDE), zero).alias("auc"),
        F.coalesce(F.sum(F.when(F.col("asset_class") == CASH, F.col("gross_value"))).cast(WIDE), zero).alias("cash"),
        F.count("*").alias("n_rows"), F.count_if(counts_toward_auc()).alias("n_counted"),
    ).select("account", "auc", "cash", "n_rows", "n_counted", "snapshot_date")


def as_positions(totals: DataFrame) -> DataFrame:
    """Totals in the form of ``positions``: a cash row and a row for all else, or one without a class where nothing counts.

    Reports that only add up values per account and day give the same results on these few rows.
    """
    def row(asset_class, value):
        return F.struct(asset_class.cast("string").alias("asset_class"), value.cast("decimal(28,6)").alias("gross_value"))

    counted = F.array(row(F.lit(CASH), F.col("cash")), row(F.lit(""), F.col("auc") - F.col("cash")))
    rows = F.when(F.col("n_counted") > 0, counted).otherwise(F.array(row(F.lit(None), F.lit(0))))
    return totals.select(F.col("account").alias("account_raw"), "snapshot_date", F.inline(rows))


def last_seen(totals: DataFrame) -> DataFrame:
    """``account, last_seen``: the last stored day of every account."""
    return totals.groupBy("account").agg(F.max("snapshot_date").alias("last_seen"))


def account_day_holes(totals: DataFrame) -> DataFrame:
    """Runs of stored days without an account, between its first and last appearance.

    Stored days are numbered, so a run is a jump in the numbers of an account's own days. ``auc_before`` and
    ``auc_after`` are the account's on the days around the run.
    """
    by_day = Window.orderBy("snapshot_date")  # one row for each stored day
    stored = totals.select("snapshot_date").distinct().select(
        "snapshot_date", F.row_number().over(by_day).alias("number"), F.lead("snapshot_date").over(by_day).alias("following"),
        F.lag("snapshot_date").over(by_day).alias("preceding"))
    own_days = Window.partitionBy("account").orderBy("snapshot_date")
    numbered = totals.select("account", "snapshot_date", "auc").join(F.broadcast(stored), "snapshot_date")
    around = numbered.select("account", "number", "following", "auc", F.lead(F.struct("number", "preceding", "auc")).over(own_days).alias("next"))
    return around.where(F.col("next")["number"] > F.col("number") + 1).select(
        "account", F.col("following").alias("missing_from"), F.col("next")["preceding"].alias("missing_to"),
        (F.col("next")["number"] - F.col("number") - 1).cast("bigint").alias("n_days"), round_money(F.col("auc")).alias("auc_before"),
        round_money(F.col("next")["auc"]).alias("auc_after"))


def account_sketches(totals: DataFrame) -> DataFrame:
    """``accounts, snapshot_date``: a sketch of each day's accounts, which can be merged with those of other days."""
    return totals.groupBy("snapshot_date").agg(F.hll_sketch_agg("account", F.lit(SKETCH_BITS)).alias("accounts")).select("accounts", "snapshot_date")


def accounts_between(sketches: DataFrame, start, end) -> DataFrame:
    """One row: about how many distinct accounts appear from ``start`` to ``end``, both included."""
    held = sketches.where(F.col("snapshot_date").between(as_date(start), as_date(end)))
    return held.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("accounts")), F.lit(0)).cast("double").alias("accounts"))


def trailing_accounts(sketches: DataFrame, windows: Iterable[int] = (7, 30, 90)) -> DataFrame:
    """``snapshot_date, window_days, accounts``: distinct accounts over the calendar days up to each stored day."""
    spans = F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days")
    ends = sketches.select(F.col("snapshot_date").alias("end"), spans)  # one row for each stored day and window
    inside = F.col("snapshot_date").between(F.date_sub(F.col("end"), F.col("window_days") - 1), F.col("end"))
    return sketches.join(F.broadcast(ends), inside).groupBy(F.col("end").alias("snapshot_date"), "window_days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).cast("double").alias("accounts"))


def missing_rows(held: DataFrame, replies: DataFrame) -> DataFrame:
    """Rows of ``replies`` for accounts that a stored day lacks; ``held`` has the daily totals of the days replied for.

    Replies for accounts that a day holds already are left out, so repairing twice adds nothing. Days that
    are not stored stay missing.
    """
    stored = F.broadcast(held.select("snapshot_date").distinct())  # one row for each stored day
    missing = with_account(replies).join(stored, "snapshot_date", "left_semi").join(held, ["account", "snapshot_date"], "left_anti")
    return missing.select(*replies.columns)


def repair_report(held: DataFrame, missing: DataFrame) -> DataFrame:
    """One row per day that ``missing`` rows add to: accounts added, rows and AuC before and after.

    ``held`` has the daily totals before the repair. A day lacks every account that is added to it, so what it
    holds afterwards is the sum of both.
    """
    def summed(totals: DataFrame, suffix: str) -> DataFrame:
        return totals.groupBy("snapshot_date").agg(
            F.count("*").alias(f"accounts_{suffix}"), F.count_if(F.col("account").isNull()).alias(f"nameless_{suffix}"),
            F.sum("n_rows").alias(f"rows_{suffix}"), F.sum("auc").alias(f"auc_{suffix}"))

    # Rows without an account are added each time, and together count as one account.
    known = F.least("nameless_held", "nameless_added")
    return summed(held, "held").join(summed(account_totals(missing), "added"), "snapshot_date").select(
        "snapshot_date", (F.col("accounts_added") - known).alias("accounts_added"), F.col("rows_held").alias("rows_before"),
        (F.col("rows_held") + F.col("rows_added")).alias("rows_after"), round_money(F.col("auc_held")).alias("auc_before"),
        round_money(F.col("auc_held") + F.col("auc_added")).alias("auc_after"))


def repaired_days(positions: DataFrame, missing: DataFrame, days: Iterable) -> DataFrame:
    """The stored ``days`` that ``missing`` rows add to, each whole: the rows it has, and the missing ones.

    Stored rows stay in the tasks that read them; only the missing ones are gathered by day.
    """
    return positions.where(F.col("snapshot_date").isin(*[as_date(d) for d in days])).unionByName(missing.hint("rebalance", "snapshot_date"))
