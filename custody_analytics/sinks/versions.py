"""Tables that are published together as one version: readers see all of them or none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def whole_folders(spark: SparkSession, path: str, key: str, marked: bool = True) -> list[str]:
    """Values of the ``key=value`` folders under ``path`` whose write was finished, in ascending order.

    Partitions of one table carry no marker of their own; ``marked=False`` lists them.
    """
    jvm = spark.sparkContext._jvm
    parent = jvm.org.apache.hadoop.fs.Path(path)
    fs = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(parent):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(parent)]
    # A write that was stopped leaves a folder without the marker of a whole one.
    whole = [n for n in names if n.startswith(f"{key}=") and (
        not marked or fs.exists(jvm.org.apache.hadoop.fs.Path(parent, f"{n}/_SUCCESS")))]
    return sorted(n.split("=", 1)[1] for n in whole)


def publish(spark: SparkSession, tables: dict[str, DataFrame], dest: str, version: str) -> None:
    """Write ``tables`` as one version under ``dest``. Text order of the versions is their order in time.

    The entry in ``published`` is written last and makes the version visible. Until then readers keep the one
    before. A rerun after a stop writes the tables again; a version that is published already stays as it is.
    """
    if version in whole_folders(spark, f"{dest}/published", "version"):
        return
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{dest}/tables/version={version}/{name}")
    entry = spark.createDataFrame([(name,) for name in tables], "name string").coalesce(1)
    entry.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{dest}/published/version={version}")


def read_published(spark: SparkSession, dest: str, name: str) -> DataFrame:
    """Table ``name`` of the newest published version under ``dest``."""
    versions = whole_folders(spark, f"{dest}/published", "version")
    if not versions:
        raise FileNotFoundError(f"nothing is published under {dest}")
    return spark.read.parquet(f"{dest}/tables/version={versions[-1]}/{name}")
