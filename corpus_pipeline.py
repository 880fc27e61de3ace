"""From raw documents to token ids: a pipeline of five stages.

Each stage gets the documents that the one before has kept and returns the same columns; the last returns
tokens. What a stage returns is written as Parquet and read again, so that a lost executor repeats one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custody_analytics.llm import bpe, language_id, mixing, secret_scan, simhash
from custody_analytics.llm.corpus import free_name, read_table, stored


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a language (null texts and texts without a letter); name it where it is missing."""
    names = free_name(docs, "predicted"), free_name(docs, "confidence")
    found = language_id.identify(docs, language_id.learn_profiles(docs), names=names)
    kept = found.where(F.col(names[0]) != language_id.UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", names[0])).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: that with the smallest id, if any has one.

    Rows are told apart by a key of their own, so different texts under one id, or without one, all stay.
    """
    key = free_name(docs, "row_key")
    keyed = stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed")
    groups = simhash.near_duplicates(keyed, id_col=key).select(key, "component_id")
    known = keyed.select(key, "doc_id").join(groups, key)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(key).alias("key"))
    first = known.groupBy("component_id").agg(F.min(place).alias("first"), F.count("*").alias("rows")).where("rows > 1")
    others = groups.join(first, "component_id").where(F.col(key) != F.col("first.key")).select(key)
    return keyed.join(others, key, "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    spans = free_name(docs, "spans")
    found = secret_scan.find_secrets(docs, spans_col=spans)
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col(spans)))
    return clean.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or drop documents as the mixture of their sources asks; those without a word are dropped."""
    copies, key = free_name(docs, "copies"), free_name(docs, "row_key")
    mixed = mixing.mix(docs)
    taken = mixed.documents.where("taken > 0").groupBy(F.col("key").alias(key)).agg(F.max(F.expr("taken div size")).cast("int").alias(copies))
    chosen = docs.withColumn(key, mixed.key).join(taken, key)
    return chosen.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document, with digests of the ids and of the text they decode to."""
    return bpe.round_trip(docs, bpe.Vocabulary.load(bpe.default_tokenizer()), with_ids=True)


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` under ``root``."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root), "pipeline")
    return docs
