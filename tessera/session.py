"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that keep plans adaptive and skew-tolerant.  Broadcasts of derived
# tables are left to AQE, which decides from measured sizes against the
# session's threshold and falls back to sort-merge beyond it.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",  # tasks expand stored segments to many times their shuffled bytes
    "spark.sql.adaptive.nonEmptyPartitionRatioForBroadcastJoin": "0",  # few keys fill few of the many partitions
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}

# AQE merges small partitions but doesn't split an aggregation's large ones, so shuffles start with many.
INITIAL_PARTITIONS = 1000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume (UTC session, AQE, dynamic overwrite)."""
    initial = max(INITIAL_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = {**RECOMMENDED_CONF, "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial)}
    for key, value in settings.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tessera") -> SparkSession:
    """A local session for tests and small runs, with the web UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    return configure(spark)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``, if the cluster set one."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if named:
        spark.sparkContext.setCheckpointDir(named)
        return spark.sparkContext.getCheckpointDir()
    return None


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder name inside the shared checkpoint folder, for results that a caller gave no place."""
    root = checkpoint_dir(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder or name an output folder")
        root = tempfile.mkdtemp(prefix="tessera-")  # single-machine sessions only
    return os.path.join(root, f"{name}-{uuid.uuid4().hex}")
