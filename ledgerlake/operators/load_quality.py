"""Figures by which a bad delivery stands out from those before it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL, rounded_ratio
from ledgerlake.operators.deliveries import KEY, ordered_loads
from ledgerlake.operators.joins import join_dimension

# Wide enough for any count or percentage, and narrow enough that halves stay exact.
_FIGURE = "decimal(20,2)"


def load_measurements(deliveries: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Rows of each load, and the percentage of them that look wrong in one way or another.

    * ``resent``: the transaction id came in an earlier load.
    * ``no_distributor``, ``no_revenue``: the cell is empty; NaN is no revenue.
    * ``unmatched``: an id equals none of its table in ``dimensions``, which
      maps key columns of ``deliveries`` to tables with the same column.

    Returns load_id, load_date, turn, metric and value, one row per load and metric.
    """
    loads = ordered_loads(deliveries)
    rows, unmatched = deliveries, []
    for key, table in dimensions.items():
        known = table.where(F.col(key).isNotNull()).select(F.col(key).alias(f"known_{key}")).distinct()
        rows = join_dimension(rows, known, key, f"known_{key}", spread_by=KEY)
        unmatched.append(F.col(key).isNotNull() & F.col(f"known_{key}").isNull())
    found = rows.groupBy("load_id").agg(
        F.count_if(F.col("distributor_id").isNull()).alias("no_distributor"),
        F.count_if(F.col("revenue_ngn").isNull() | F.isnan("revenue_ngn")).alias("no_revenue"),
        F.count_if(reduce(Column.__or__, unmatched, F.lit(False))).alias("unmatched"),
    )
    # Each id has one row per load from here on, however often a load repeats it.
    sent = deliveries.where(F.col(KEY).isNotNull()).groupBy(KEY, "load_id").agg(F.count("*").alias("n")).join(loads, "load_id")
    resent = sent.withColumn("first", F.min("turn").over(Window.partitionBy(KEY))).where("turn > first")
    resent = resent.groupBy("load_id").agg(F.sum("n").alias("resent"))
    counted = loads.join(found, "load_id").join(resent, "load_id", "left").fillna(0, "resent")
    shares = ("resent", "no_distributor", "no_revenue", "unmatched")
    figures = [F.struct(F.lit("rows").alias("metric"), F.col("received").cast(_FIGURE).alias("value"))]
    figures += [F.struct(F.lit(s).alias("metric"), rounded_ratio(s, "received").cast(_FIGURE).alias("value")) for s in shares]
    return counted.select("load_id", "load_date", "turn", F.inline(F.array(*figures)))


def _median(values: Column) -> Column:
    ordered, size = F.array_sort(values), F.size(values)
    middle = [F.get(ordered, F.floor(i / 2).cast("int")) for i in (size - 1, size)]
    return (middle[0] + middle[1]) * F.expr("0.5BD")


def load_alerts(measurements: DataFrame, history: int = 12, tolerance: int = 8) -> DataFrame:
    """Flag the figures of a load that are far from those of the ``history`` loads before it.

    ``usual`` is their median and ``spread`` the median distance from it, at
    least 1, so neither follows a single bad load.  More than ``tolerance``
    spreads away is an alert.  Earlier loads than that have too little to
    compare with, and NULL in all three columns.
    """
    before = Window.partitionBy("metric").orderBy("turn").rowsBetween(-history, -1)
    rows = measurements.withColumn("before", F.collect_list("value").over(before))
    rows = rows.withColumn("usual", F.when(F.size("before") == history, _median(F.col("before"))))
    distances = F.transform("before", lambda value: F.abs(value - F.col("usual")))
    spread = F.when(F.col("usual").isNotNull(), F.greatest(_median(distances), F.lit(1)))
    rows = rows.withColumn("spread", spread)
    return rows.select(
        "load_id",
        "load_date",
        "metric",
        F.col("value").cast(TOTAL).alias("value"),
        F.col("usual").cast("decimal(38,4)").alias("usual"),
        F.col("spread").cast("decimal(38,4)").alias("spread"),
        (F.abs(F.col("value") - F.col("usual")) > tolerance * F.col("spread")).alias("alert"),
    )
