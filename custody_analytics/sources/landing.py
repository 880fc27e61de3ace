"""Landed files: listings of a storage prefix and landed custodian responses."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def landing_manifest(spark: SparkSession, prefix: str) -> DataFrame:
    """``name, size_kb, updated_at`` of every file under ``prefix`` (recursively), by name.

    The ``binaryFile`` source lists files in parallel and never reads their content here, because only
    path, length and modification time are selected.
    """
    if "://" not in prefix and not prefix.startswith(("file:", "/")):
        prefix = os.path.abspath(prefix)
    base = prefix.rstrip("/") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    # Listed paths are URIs (``file:/…`` locally); the name is the part after the prefix.
    path = F.regexp_replace(F.col("path"), r"^file:", "")
    local_base = base.removeprefix("file:")
    name = F.when(path.startswith(local_base), path.substr(len(local_base) + 1, 1 << 20)).otherwise(path)
    return files.select(
        name.alias("name"),
        F.round(F.col("length") / F.lit(1024.0), 1).alias("size_kb"),
        F.col("modificationTime").alias("updated_at"),
    ).orderBy("name")
