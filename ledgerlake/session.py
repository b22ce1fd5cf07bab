"""Session settings that the library relies on.

The library never changes settings that a cluster already provides; it only
fills in values that are unset, so the same code runs on a laptop and on a
large cluster.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the library wants.  Adaptive execution re-plans joins and splits
# skewed shuffle partitions (one distributor may hold a large share of sales);
# UTC keeps timestamps without zone stable between machines.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

PARTITION_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
HASHED_PART_BYTES = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
PART_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended settings where the session leaves them unset."""
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only when none is configured.

    On a cluster ``spark.checkpoint.dir`` names a shared folder and is used as is.
    A fresh folder under the system temporary directory is chosen only for a
    local session that has none.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="ledgerlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A setting for a while, where the session leaves it unset."""
    unset = spark.conf.get(key, None) is None
    if unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if unset:
            spark.conf.unset(key)


def partitions_side_by_side(spark: SparkSession) -> AbstractContextManager[None]:
    """Let a task write some partition folders at once, where the session doesn't say how many.

    By default Spark sorts all rows of a task by their partition first, for
    which a task with many wide rows takes gigabytes.  With more partitions than
    this, only the rows of those that come last are sorted.
    """
    return _setting(spark, PARTITION_WRITERS, "8")


def small_sides_hashed(spark: SparkSession) -> AbstractContextManager[None]:
    """Let shuffled joins look rows up in the parts of the smaller side, where the session doesn't say how large these may be.

    By default Spark sorts both sides of such a join, for which a task holds
    all its rows of the larger one in memory.
    """
    return _setting(spark, HASHED_PART_BYTES, spark.conf.get(PART_BYTES))


def shuffles_removed(spark: SparkSession) -> AbstractContextManager[None]:
    """Remove the shuffle files of each query as soon as it has ended.

    By default they stay on the executors' disks until the driver happens to
    collect its garbage, so those of a job with many steps add up.
    """
    return _setting(spark, SHUFFLE_CLEANUP, "true")


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "ledgerlake") -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", os.environ.get("LEDGERLAKE_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used where two passes must see the same rows, or where recomputing a
    long lineage after a lost executor would be costly.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
