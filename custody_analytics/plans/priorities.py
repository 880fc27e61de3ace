"""Daily advisor priorities: batch alerts, four rules per advisor, ranking and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custody_analytics.operators import priorities as pr
from custody_analytics.operators import alerts as al
from custody_analytics.plans.context import ReportContext
from custody_analytics.session import shared_root
from custody_analytics.sinks.versions import whole_folders
from custody_analytics.sinks.writers import publish_documents


def _batch_lists(spark: SparkSession, root: str, as_of, dimensions: str | None = None,
                 totals: str | None = None) -> tuple[ReportContext, dict[str, DataFrame]]:
    """The four batch alert lists from one shared context (dimensions built once per plan)."""
    ctx = ReportContext(spark, root, as_of, dimensions=dimensions, totals=totals)
    t = ctx.tables
    positions = ctx.balances
    return ctx, {
        "cash": al.idle_cash(positions, ctx.names, ctx.advisors, n=None),
        "maturity": al.upcoming_maturities(t.positions, ctx.names, ctx.advisors, ctx.as_of, 30, None, by_subclass=False),
        "dormancy": al.dormant_accounts(t.revenue, positions, ctx.names, ctx.advisors, ctx.as_of, 30, None,
                                        never_billed_from=al.BATCH_DORMANCY_ORIGIN),
        "drop": al.auc_drops(positions, ctx.names, ctx.advisors, 60, None),
    }


def _rules(spark: SparkSession, root: str, as_of, include_today: bool = True,
           dimensions: str | None = None, totals: str | None = None) -> tuple[ReportContext, list[DataFrame]]:
    ctx, lists = _batch_lists(spark, root, as_of, dimensions, totals)
    return ctx, [
        pr.cash_priorities(lists["cash"]),
        pr.maturity_priorities(lists["maturity"], ctx.as_of, include_today),
        pr.dormancy_priorities(lists["dormancy"]),
        pr.drop_priorities(lists["drop"]),
    ]


def cash_priorities(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """One idle-cash item per advisor."""
    return _rules(spark, root, as_of)[1][0]


def maturity_priorities(spark: SparkSession, root: str, as_of=None, include_today: bool = True) -> DataFrame:
    """Maturity items per advisor: due by this Sunday is high, later within thirty days medium."""
    return _rules(spark, root, as_of, include_today)[1][1]


def dormancy_priorities(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Dormancy items per advisor by length and number of accounts."""
    return _rules(spark, root, as_of)[1][2]


def drop_priorities(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Drop items per advisor; big drops take precedence over moderate ones."""
    return _rules(spark, root, as_of)[1][3]


def advisor_priorities(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every advisor's items ranked by level, then rule and bucket order."""
    return pr.advisor_priorities(*_rules(spark, root, as_of)[1])


def office_priorities(spark: SparkSession, root: str, as_of=None, n: int = 15) -> DataFrame:
    """The fifteen most urgent items across all advisors."""
    return pr.office_priorities(advisor_priorities(spark, root, as_of), n)


def daily_advisor_priorities(spark: SparkSession, root: str, as_of=None, generated_at=None,
                             with_texts: bool = False, dimensions: str | None = None, totals: str | None = None) -> DataFrame:
    """The documents of one daily run: one per advisor with items, plus the office document.

    ``generated_at`` defaults to 08:00 UTC of the report date, the scheduled run time. ``with_texts``
    adds each item's title and description. With a folder of stored daily ``totals`` all detectors but the
    maturities read it instead of holdings.
    """
    # The ranked items feed both the advisor documents and the office list: materialise them once, in one
    # job, in the shared checkpoint folder so the four detectors run once and survive executor loss.
    shared_root(spark)
    ctx, rules = _rules(spark, root, as_of, dimensions=dimensions, totals=totals)
    if with_texts:  # texts need the rules' own rows, too
        rules = [rule.checkpoint(eager=True) for rule in rules]
    items = pr.advisor_priorities(*rules).checkpoint(eager=True)
    office = pr.office_priorities(items)
    ts = generated_at
    if ts is None:
        ts = F.to_timestamp(F.concat(ctx.as_of.cast("string"), F.lit(" 08:00:00")))
    texts = pr.item_texts(*rules, ctx.names) if with_texts else None
    return pr.priority_documents(items, office, ts, texts)


def run_daily_advisor_priorities(spark: SparkSession, root: str, documents: str, as_of=None, generated_at=None,
                                 full_refresh: bool = False, with_texts: bool = True, totals: str | None = None) -> str:
    """Publish the day's priority documents as a new version under ``documents``; returns its folder.

    Documents are upserted by ``doc_id`` over the newest earlier version: an advisor without items today
    keeps the previous document, unless ``full_refresh`` replaces the whole set. Versions are named by
    the run's report date, so one run per day is kept and a rerun of the same day rewrites the same
    version from the same previous one.
    """
    today = daily_advisor_priorities(spark, root, as_of, generated_at, with_texts, totals=totals)
    day = today.select(F.date_format("generated_at", "yyyy-MM-dd")).first()[0]
    previous = None
    earlier = [v for v in whole_folders(spark, documents, "day") if v < day]
    if earlier and not full_refresh:
        previous = spark.read.parquet(f"{documents}/day={earlier[-1]}")
    published = publish_documents(today, previous, full_refresh)
    target = f"{documents}/day={day}"
    published.write.mode("overwrite").parquet(target)
    return target
