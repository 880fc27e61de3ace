"""Advisor priority rules applied to the batch alert lists.

Each rule groups one alert list by advisor (trimmed, upper-cased, blanks dropped) and emits items with
a level (``high``, ``medium``, ``low``), counts, totals and a featured account. Rules run as grouped
aggregations shuffled by advisor; arg-max choices use a struct key with the account as the last tie
breaker, so every choice is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custody_analytics.functions.dates import as_date
from custody_analytics.functions.keys import strip_ws
from custody_analytics.functions.text import accent_free_key, compact_money

LEVELS = ["high", "medium", "low"]
RULES = ["cash", "maturity", "dormancy", "drop"]
# Bucket order within one rule: maturity high before medium, dormancy long before short, drops big first.
BUCKETS = {"high": 0, "medium": 1, "long": 0, "short": 1, "big": 0, "moderate": 1}

CASH_HIGH, CASH_MEDIUM = 200_000, 50_000
MATURITY_MIN_VALUE, MATURITY_HORIZON = 3_000, 30
DORMANCY_LONG_DAYS, DORMANCY_SHORT_DAYS, DORMANCY_MANY = 60, 30, 3
DROP_BIG, DROP_MODERATE, DROP_HUGE, DROP_MANY = 100_000, 30_000, 500_000, 2


def _by_advisor(df: DataFrame) -> DataFrame:
    adv = F.upper(strip_ws(F.col("advisor")))
    return df.withColumn("advisor", adv).where(F.col("advisor").isNotNull() & (F.col("advisor") != ""))


def _money(c: Column) -> Column:
    return c.cast("decimal(38,2)")


def cash_priorities(cash: DataFrame) -> DataFrame:
    """One item per advisor over the idle-cash accounts, levelled by the advisor's total cash."""
    agg = _by_advisor(cash).groupBy("advisor").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        _money(F.sum("cash")).alias("total"),
        F.min_by("account", F.struct((-F.col("cash")).alias("c"), F.col("account").alias("a"))).alias("featured_account"),
        _money(F.max("cash")).alias("featured_value"),
    )
    level = F.when(F.col("total") >= CASH_HIGH, "high").when(F.col("total") >= CASH_MEDIUM, "medium").otherwise("low")
    return agg.select("advisor", F.lit("cash").alias("kind"), level.alias("level"), "n_accounts", "total",
                      "featured_account", "featured_value")


def maturity_priorities(maturities: DataFrame, as_of, include_today: bool = True) -> DataFrame:
    """Maturities of at least 3,000: due by the coming Sunday is ``high``, later within 30 days ``medium``.

    ``include_today=False`` leaves holdings maturing on the report day out of both buckets.
    """
    a = as_date(as_of)
    week_left = F.lit(6) - F.weekday(a)
    rows = _by_advisor(maturities).where(F.col("value") >= MATURITY_MIN_VALUE)
    if not include_today:
        rows = rows.where(F.col("days_left") > 0)
    bucket = (
        F.when(F.col("days_left") <= week_left, "high")
        .when(F.col("days_left") <= MATURITY_HORIZON, "medium")
    )
    rows = rows.withColumn("level", bucket).where(F.col("level").isNotNull())
    agg = rows.groupBy("advisor", "level").agg(
        F.count(F.lit(1)).alias("n_rows"),
        _money(F.sum("value")).alias("total"),
        F.min_by("account", F.struct("days_left", (-F.col("value")).alias("v"), "account")).alias("featured_account"),
        F.min("days_left").cast("int").alias("featured_days"),
    )
    return agg.select("advisor", F.lit("maturity").alias("kind"), "level", "n_rows", "total", "featured_account",
                      "featured_days")


def dormancy_priorities(dormant: DataFrame) -> DataFrame:
    """Dormant funded accounts per advisor: a ``long`` (60+ days) and a ``short`` (30–59) bucket."""
    bucket = (
        F.when(F.col("days_dormant") >= DORMANCY_LONG_DAYS, "long")
        .when(F.col("days_dormant") >= DORMANCY_SHORT_DAYS, "short")
    )
    rows = _by_advisor(dormant).withColumn("bucket", bucket).where(F.col("bucket").isNotNull())
    agg = rows.groupBy("advisor", "bucket").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.min_by("account", F.struct((-F.col("days_dormant")).alias("d"), "account")).alias("featured_account"),
        F.max("days_dormant").cast("int").alias("featured_days"),
    )
    many = F.col("n_accounts") >= DORMANCY_MANY
    level = F.when(F.col("bucket") == "long", F.when(many, "high").otherwise("medium")).otherwise(
        F.when(many, "medium").otherwise("low")
    )
    return agg.select("advisor", "bucket", F.lit("dormancy").alias("kind"), level.alias("level"), "n_accounts",
                      "featured_account", "featured_days")


def drop_priorities(drops: DataFrame) -> DataFrame:
    """Falls in AuC per advisor: one item over big drops (> 100,000) or, only if none, moderate ones."""
    rows = _by_advisor(drops).withColumn("drop", (F.col("prior_auc") - F.col("auc")).cast("decimal(38,2)"))
    bucket = F.when(F.col("drop") > DROP_BIG, "big").when(F.col("drop") > DROP_MODERATE, "moderate")
    rows = rows.withColumn("bucket", bucket).where(F.col("bucket").isNotNull())
    agg = rows.groupBy("advisor", "bucket").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        _money(F.sum("drop")).alias("total"),
        F.min_by("account", F.struct((-F.col("drop")).alias("d"), "account")).alias("featured_account"),
        _money(F.max("drop")).alias("featured_value"),
    )
    big = agg.where(F.col("bucket") == "big")
    top_bucket = big.unionByName(agg.where(F.col("bucket") == "moderate").join(big.select("advisor"), "advisor",
                                                                               "left_anti"))
    many = F.col("n_accounts") >= DROP_MANY
    big_level = F.when(many | (F.col("featured_value") > DROP_HUGE), "high").otherwise("medium")
    level = F.when(F.col("bucket") == "big", big_level).otherwise(F.when(many, "medium").otherwise("low"))
    return top_bucket.select("advisor", "bucket", F.lit("drop").alias("kind"), level.alias("level"), "n_accounts",
                             "total", "featured_account", "featured_value")


def _order_index(values: list[str] | dict, col: Column) -> Column:
    items = list(values.items()) if isinstance(values, dict) else [(v, i) for i, v in enumerate(values)]
    return F.element_at(F.create_map(*[F.lit(x) for kv in items for x in kv]), col)


def advisor_priorities(cash: DataFrame, maturity: DataFrame, dormancy: DataFrame, drop: DataFrame) -> DataFrame:
    """All items of each advisor ranked by level; ties keep rule order, then bucket order."""
    def items(df: DataFrame, bucket: Column) -> DataFrame:
        return df.select("advisor", "kind", "level", bucket.alias("bucket"), "featured_account")

    allitems = (
        items(cash, F.lit(None).cast("string"))
        .unionByName(items(maturity, F.col("level")))
        .unionByName(items(dormancy, F.col("bucket")))
        .unionByName(items(drop, F.col("bucket")))
    )
    w = Window.partitionBy("advisor").orderBy(
        _order_index(LEVELS, F.col("level")), _order_index(RULES, F.col("kind")),
        F.coalesce(_order_index(BUCKETS, F.col("bucket")), F.lit(0)),
    )
    return allitems.withColumn("rank", F.row_number().over(w)).select(
        "advisor", "rank", "kind", "level", "bucket", "featured_account"
    ).orderBy("advisor", "rank")


def office_priorities(items: DataFrame, n: int = 15) -> DataFrame:
    """The office list: the first ``n`` items by level, advisor name and the advisor's rank."""
    order = [_order_index(LEVELS, F.col("level")), F.col("advisor"), F.col("rank")]
    top = items.orderBy(*order).limit(n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order))).select(
        "position", "advisor", "rank", "kind", "level", "featured_account"
    ).orderBy("position")


ITEM_FIELDS = ["kind", "level", "featured_account", "advisor"]


def priority_documents(items: DataFrame, office: DataFrame, generated_at, texts: DataFrame | None = None) -> DataFrame:
    """One document per advisor with items in rank order, plus the ``admin`` document of the office list.

    ``doc_id`` is the advisor name without accents, lower-cased, trimmed, with spaces as ``_``. With
    ``texts`` (from ``item_texts``) every item also carries its title and description.
    """
    ts = generated_at if isinstance(generated_at, Column) else F.lit(str(generated_at)).cast("timestamp")
    fields = list(ITEM_FIELDS)
    if texts is not None:
        keys = ["advisor", "kind", "level", "bucket"]
        t = texts.select(*keys, "title", "description")
        cond = [items[k].eqNullSafe(t[k]) for k in keys]
        items = items.join(t, cond, "left").select(items["*"], t["title"], t["description"])
        office = office.join(items.select("advisor", "rank", "title", "description"), ["advisor", "rank"], "left")
        fields += ["title", "description"]

    def doc(df: DataFrame, key: str) -> Column:
        return F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), *[F.col(c) for c in fields]))),
            lambda x: F.struct(*[x[c].alias(c) for c in fields]),
        )

    per_advisor = items.groupBy("advisor").agg(doc(items, "rank").alias("items")).select(
        accent_free_key(F.col("advisor")).alias("doc_id"), "advisor", ts.alias("generated_at"), "items"
    )
    admin = office.agg(doc(office, "position").alias("items")).select(
        F.lit("admin").alias("doc_id"), F.lit("admin").alias("advisor"), ts.alias("generated_at"), "items"
    )
    return per_advisor.unionByName(admin)


def item_texts(cash: DataFrame, maturity: DataFrame, dormancy: DataFrame, drop: DataFrame,
               names: DataFrame) -> DataFrame:
    """``advisor, kind, level, bucket, title, description`` for every rule item, in the office's language.

    The description features the client's name, or the account when the name is empty; ``names`` is
    keyed by ``account``.
    """
    def who(df: DataFrame) -> DataFrame:
        n = names.select(F.col("account").alias("featured_account"), F.col("client").alias("_client"))
        out = df.join(n, "featured_account", "left")
        client = F.when(F.coalesce(strip_ws(F.col("_client")), F.lit("")) != "", strip_ws(F.col("_client")))
        return out.withColumn("_who", F.coalesce(client, F.concat(F.lit("conta "), F.col("featured_account"))))

    def n(c: str, one: str, many: str) -> Column:
        return F.concat(F.col(c).cast("string"), F.lit(" "), F.when(F.col(c) == 1, F.lit(one)).otherwise(F.lit(many)))

    c = who(cash).select(
        "advisor", "kind", "level", F.lit(None).cast("string").alias("bucket"),
        F.concat(F.lit("Caixa disponível: "), compact_money(F.col("total")), F.lit(" em "),
                 n("n_accounts", "conta", "contas")).alias("title"),
        F.concat(F.lit("Maior saldo: "), F.col("_who"), F.lit(", "), compact_money(F.col("featured_value")),
                 F.lit(".")).alias("description"))
    m = who(maturity).select(
        "advisor", "kind", "level", F.col("level").alias("bucket"),
        F.concat(F.when(F.col("level") == "high", F.lit("Vencimentos até domingo: "))
                 .otherwise(F.lit("Vencimentos em até 30 dias: ")), n("n_rows", "ativo", "ativos"), F.lit(", "),
                 compact_money(F.col("total"))).alias("title"),
        F.concat(F.lit("Mais próximo: "), F.col("_who"),
                 F.when(F.col("featured_days") == 0, F.lit(", vence hoje."))
                 .otherwise(F.concat(F.lit(", em "), F.col("featured_days").cast("string"),
                                     F.when(F.col("featured_days") == 1, F.lit(" dia.")).otherwise(F.lit(" dias.")))))
        .alias("description"))
    d = who(dormancy).select(
        "advisor", "kind", "level", "bucket",
        F.concat(n("n_accounts", "conta", "contas"),
                 F.when(F.col("bucket") == "long", F.lit(" sem receita há 60 dias ou mais"))
                 .otherwise(F.lit(" sem receita entre 30 e 59 dias"))).alias("title"),
        F.concat(F.lit("Há mais tempo: "), F.col("_who"), F.lit(", "), F.col("featured_days").cast("string"),
                 F.lit(" dias.")).alias("description"))
    q = who(drop).select(
        "advisor", "kind", "level", "bucket",
        F.concat(n("n_accounts", "queda", "quedas"),
                 F.when(F.col("bucket") == "big", F.lit(" acima de R$ 100 mil"))
                 .otherwise(F.lit(" entre R$ 30 mil e R$ 100 mil")), F.lit(": "), compact_money(F.col("total")))
        .alias("title"),
        F.concat(F.lit("Maior queda: "), F.col("_who"), F.lit(", "), compact_money(F.col("featured_value")),
                 F.lit(".")).alias("description"))
    return c.unionByName(m).unionByName(d).unionByName(q)
