"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Distinct counts and quantiles use Spark's mergeable sketches
(HyperLogLog++ and Greenwald-Khanna), which are built per partition and
merged, so memory stays fixed per group however many rows there are.
Heavy hitters use an exact grouped count, whose partial aggregation already
combines a hot key inside each task; the answer is therefore exact, which
is within any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import reliable_checkpoint


def approx_distinct_distributors_per_month(transactions: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct distributor ids per calendar month of the sale date."""
    return transactions.groupBy(
        F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")
    ).agg(F.approx_count_distinct("distributor_id", relative_sd).cast("double").alias("distributors"))


def approx_revenue_quantiles_by_category(sales: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line revenue per category."""
    q = F.percentile_approx("revenue_ngn", [0.5, 0.9, 0.99], accuracy)
    return sales.groupBy("category").agg(q.alias("q")).select(
        "category",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_heavy_hitter_distributors(transactions: DataFrame, share: float = 0.01) -> DataFrame:
    """Distributor ids holding at least ``share`` of all transaction rows, with their row counts."""
    counts = transactions.groupBy("distributor_id").agg(F.count(F.lit(1)).alias("rows"))
    counts = reliable_checkpoint(counts)
    total = counts.agg(F.sum("rows")).first()[0] or 0
    return counts.where(F.col("rows") >= F.lit(share * total)).select(
        "distributor_id", F.col("rows").cast("double").alias("rows_estimate")
    )
