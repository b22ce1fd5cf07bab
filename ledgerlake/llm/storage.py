"""Intermediate tables in the shared folder, and joins that keep hot groups apart."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir, shuffles_removed

HOT_SHARE = 1000


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and the
    shuffles that led to them are removed.  ``compression`` is a Parquet codec;
    without one the session's is used.
    """
    path = scratch_path(df.sparkSession, label)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Join ``rows`` to ``groups``, which has one row per key with its row count.

    A group that holds over a thousandth of all ``total`` rows would swamp one
    task.  There are fewer than a thousand such groups, so their rows are
    broadcast, and only the rest is shuffled on the key.
    """
    is_hot = F.col(size) * HOT_SHARE > F.lit(total)
    hot = F.broadcast(groups.filter(is_hot))
    by_broadcast = rows.join(hot, key)
    by_shuffle = rows.join(hot.select(key), key, "left_anti").join(groups.filter(~is_hot), key)
    return by_broadcast.unionByName(by_shuffle)
