"""Positions and running totals over a global order, computed in parallel.

A window without ``partitionBy`` (or partitioned by a handful of regions)
sends every row to one task.  These helpers instead range-partition the rows
on the ordering, number them inside each partition, and add the totals of all
earlier partitions, which form a table with one row per partition and group.
Only that small table is combined on one side of a broadcast join.

The range-partitioned rows are checkpointed to the reliable checkpoint folder
so that the counting pass and the numbering pass see the same placement even
if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import reliable_checkpoint

_PID = "__partition"
_LOCAL = "__local"


def _partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    weight: Column | str | None = None,
    position: str = "position",
    before: str | None = None,
) -> DataFrame:
    """Add the 0-based ``position`` of each row in ``order`` within its ``group``.

    ``order`` must be a total order inside each group (add a unique tiebreak).
    With ``weight`` set, ``before`` receives the sum of the weight over all
    rows that come strictly earlier in the same group (0 for the first row).
    """
    group_cols = [F.col(g) for g in group]
    ranged = (
        df.repartitionByRange(_partition_count(df), *group_cols, *order)
        .sortWithinPartitions(*group_cols, *order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_LOCAL, F.monotonically_increasing_id())
    )
    if weight is not None:
        ranged = ranged.withColumn("__weight", weight if isinstance(weight, Column) else F.col(weight))
    ranged = reliable_checkpoint(ranged)

    aggs = [F.count(F.lit(1)).alias("__n"), F.min(_LOCAL).alias("__first")]
    if weight is not None:
        aggs.append(F.sum("__weight").alias("__w"))
    stats = ranged.groupBy(_PID, *group).agg(*aggs)
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("__n_before", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    if weight is not None:
        offsets = offsets.withColumn("__w_before", F.sum("__w").over(earlier))
    # One row per (partition, group) met in it: at most partitions + groups - 1
    # rows, so without groups it is bounded by the partition count.
    offsets = offsets.select(
        F.col(_PID).alias("__o_pid"),
        *[F.col(g).alias(f"__o_{i}") for i, g in enumerate(group)],
        *[c for c in offsets.columns if c.startswith("__") and c != _PID],
    )
    offsets = F.broadcast(offsets) if not group else offsets
    condition = F.col(_PID) == F.col("__o_pid")
    for i, g in enumerate(group):
        condition = condition & F.col(g).eqNullSafe(F.col(f"__o_{i}"))
    result = ranged.join(offsets, condition, "inner").drop("__o_pid", *[f"__o_{i}" for i in range(len(group))])
    result = result.withColumn(position, F.col("__n_before") + F.col(_LOCAL) - F.col("__first"))
    if weight is not None and before is not None:
        local_earlier = Window.partitionBy(_PID, *group).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, -1)
        zero = F.lit(0).cast(ranged.schema["__weight"].dataType)
        result = result.withColumn(
            before,
            F.coalesce(F.col("__w_before"), zero) + F.coalesce(F.sum("__weight").over(local_earlier), zero),
        )
    drop = [_PID, _LOCAL, "__n", "__first", "__n_before", "__w", "__w_before", "__weight"]
    return result.drop(*[c for c in drop if c in result.columns])


def equal_size_bucket(position: Column, total: Column, buckets: int) -> Column:
    """1-based bucket of a 0-based position when ``total`` rows are split into
    ``buckets`` groups whose sizes differ by at most one, earlier groups larger."""
    size = F.floor(total / buckets)
    larger = total % buckets
    cut = larger * (size + 1)
    return (
        F.when(position < cut, F.floor(position / (size + 1)))
        .otherwise(larger + F.floor((position - cut) / F.greatest(size, F.lit(1))))
        .cast("int")
        + 1
    )
