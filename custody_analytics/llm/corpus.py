"""Reads of the text and vector tables, and lineage cuts in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custody_analytics.session import fresh_dir
from custody_analytics.sources.tables import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root``, with the schema its files carry."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder below the shared root and read it back.

    Later reads then depend on files every executor can reach, not on the work that made them.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """True for rows whose CRC-32 of the id as text leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def bounded_sample(rows: DataFrame, class_col: str, id_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class (all, where there are fewer), chosen by a hash of their ids.

    Classes are few (labels, languages): one count for each goes through the driver.
    """
    counts = rows.groupBy(class_col).count().collect()
    share = F.lit(0.0)
    for value, count in counts:
        share = F.when(F.col(class_col) == F.lit(value), F.lit(per_class / count)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < share * (1 << 20))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, text_col: str, id_col: str, per_label: int) -> DataFrame:
    """``id, label, text`` of about ``per_label`` documents of each label.

    The labels are sampled first, so only their bounded sample is sent to the documents.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label is not null")
    sample = bounded_sample(known, "label", "id", per_label)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id").select("id", "label", "text")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
