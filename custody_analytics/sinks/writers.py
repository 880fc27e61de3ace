"""Idempotent writers for day-partitioned snapshots, append-only registries, exports and documents."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from custody_analytics.session import shared_root


def write_snapshots(df: DataFrame, path: str, date_col: str, gathered: bool = False) -> None:
    """Replace only the days present in ``df`` under a table partitioned by ``date_col``.

    Dynamic partition overwrite leaves every other day intact, so rerunning a load rewrites the same
    days with the same rows. An empty input carries no day, so it changes nothing (and the input is
    evaluated once, by the write itself). ``df`` may read the table itself, since days are replaced only
    after all of them are written. With ``gathered``, each task of ``df`` holds few days already, and its rows
    are written without another shuffle.
    """
    # Rebalance by day: rows of one day land in the same output partitions where possible, and adaptive
    # execution splits a large day into advisory-sized partitions instead of one task per day.
    (
        (df if gathered else df.hint("rebalance", date_col))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def append_new(spark: SparkSession, rows: DataFrame, path: str, key: str, schema: str | StructType) -> DataFrame:
    """Append the rows whose ``key`` is not yet stored (null keys in the store block nothing).

    Existing rows are never rewritten. Rows are checked against the store at write time, so a rerun after
    a partial failure appends nothing twice. Returns the rows that were appended.
    """
    try:
        stored = spark.read.schema(schema).parquet(path).where(F.col(key).isNotNull()).select(key)
        fresh = rows.join(stored, key, "left_anti")
    except AnalysisException as err:  # a missing store is created by the first append
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        fresh = rows
    shared_root(spark)
    # Cut the lineage to the store before appending to it, so the anti join is not re-evaluated mid-write.
    fresh = fresh.checkpoint(eager=True)
    fresh.write.mode("append").parquet(path)
    return fresh


def write_new_version(df: DataFrame, path: str) -> str:
    """Write a folded table to a fresh version folder, never over its own input; returns the folder."""
    df.write.mode("errorifexists").parquet(path)
    return path


def export_csv(df: DataFrame, path: str) -> str:
    """Write one CSV file with a header row, in the DataFrame's order; returns the folder holding it."""
    df.coalesce(1).write.mode("overwrite").option("header", "true").option("emptyValue", "").csv(path)
    return path


def publish_documents(new_docs: DataFrame, previous: DataFrame | None, full_refresh: bool = False) -> DataFrame:
    """Upsert documents by ``doc_id``: new documents replace their namesakes, others keep the previous one.

    With ``full_refresh`` (or no previous set) only the new documents remain.
    """
    if full_refresh or previous is None:
        return new_docs
    kept = previous.join(new_docs.select("doc_id"), "doc_id", "left_anti")
    return new_docs.unionByName(kept)
