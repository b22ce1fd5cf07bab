"""How corrections that came later change months already published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL, exact_sum

PERIOD = ("year", "month", "region")


def published_figures(sales: DataFrame) -> DataFrame:
    """Rows and revenue of the sales mart per year, month and region."""
    return sales.groupBy(*PERIOD).agg(F.count("*").alias("transactions"), exact_sum("revenue_ngn").alias("revenue"))


def restated_figures(before: DataFrame, sales: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Compare ``published_figures`` of an earlier state with the sales mart as it is now.

    The change is split into the revenue of ``new_ids``, the transactions that
    the mart did not have before, and corrections of those that it had.  A sale
    that moved to another month or region is a correction in both.
    """
    is_new = new_ids.select(F.col("transaction_id").alias("new_id")).distinct()
    new_revenue = F.when(F.col("new_id").isNotNull(), F.col("revenue_ngn"))
    now = sales.join(is_new, F.col("transaction_id") == F.col("new_id"), "left").groupBy(*PERIOD).agg(
        F.count("*").alias("transactions_after"),
        exact_sum("revenue_ngn").alias("revenue_after"),
        exact_sum(new_revenue).alias("revenue_new"),
    )
    earlier = before.withColumnsRenamed({"transactions": "transactions_before", "revenue": "revenue_before"})
    figures = ("transactions_before", "transactions_after", "revenue_before", "revenue_after", "revenue_new")
    # Summing the two puts groups with a NULL together, which a join would not.
    both = earlier.unionByName(now, allowMissingColumns=True).groupBy(*PERIOD).agg(
        *[F.coalesce(F.sum(f), F.lit(0)).cast("bigint" if f.startswith("transactions") else TOTAL).alias(f) for f in figures]
    )
    corrected = F.col("revenue_after") - F.col("revenue_before") - F.col("revenue_new")
    return both.withColumn("revenue_corrected", corrected.cast(TOTAL))
