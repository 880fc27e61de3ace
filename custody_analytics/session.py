"""Session construction and the shared scratch location for lineage cuts and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC clock, adaptive execution (coalescing and skew splitting),
# no web UI, and ANSI mode left at the Spark default.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Checkpoint files a job wrote are removed once their data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app_name: str = "custody-analytics",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    The number of shuffle partitions stays as the cluster sets it unless one is given.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a folder every executor can reach (HDFS, object store); it is never
    replaced by a machine-local path there. A local session without the setting gets a fresh scratch
    folder of its own, registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(scratch)
    return scratch


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
