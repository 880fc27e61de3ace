"""Read a tenant's tables by name, always with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custody_analytics import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a tenant root: ``<root>/<name>.parquet`` (file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema.

    A day-partitioned folder (``snapshot_date=…/``) and a single file read the same way; the declared
    type of the partition column wins over discovery, and filters on it prune whole folders.
    """
    schema = schemas.TABLES[name]
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    df = reader.load(table_path(root, name) if fmt == "parquet" else f"{root.rstrip('/')}/{name}.{fmt}")
    # A partition column is appended last by discovery; keep the declared column order.
    return df.select(*schemas.column_names(schema))


class Tables:
    """Lazy accessors for the tables under one root; each property is a fresh DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return scan_table(self.spark, self.root, name)
        raise AttributeError(name)
