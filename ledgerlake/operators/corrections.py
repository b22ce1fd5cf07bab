"""Likely typing errors in the sheets, and what was probably meant."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL, exact_sum, rounded_ratio

# Ids that differ only in case or surrounding white space (tabs and no-break spaces too) are alike.
_OUTER_SPACE = r"(?U)^\s+|\s+$"
# How an amount can be keyed wrongly, likeliest first.
FACTORS = ("10", "0.1", "-1")


def orphan_key_repair(transactions: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The dimension id that each mistyped id of the fact means, with the sales that hang on it.

    ``dimensions`` maps a key column of ``transactions`` to the table that has
    the same column.  An id that equals no dimension id, but is like one, is
    matched to it; it is reported with a NULL match if several different
    dimension ids are like it.  Sales are summed per id before any join.
    """

    def alike(key: str) -> Column:
        return F.lower(F.regexp_replace(key, _OUTER_SPACE, ""))

    def repaired(key: str, dimension: DataFrame) -> DataFrame:
        known = dimension.where(F.col(key).isNotNull()).select(F.col(key).alias("known_id")).distinct()
        sold = transactions.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count("*").alias("transactions"), exact_sum("revenue_ngn").alias("revenue")
        )
        orphans = sold.join(known, F.col(key) == F.col("known_id"), "left_anti").withColumn("alike", alike(key))
        meant = known.groupBy(alike("known_id").alias("alike")).agg(F.count("*").alias("n"), F.min("known_id").alias("known_id"))
        return orphans.join(meant, "alike").select(
            F.lit(key).alias("key_name"),
            F.col(key).alias("id"),
            F.when(F.col("n") == 1, F.col("known_id")).alias("matched_id"),
            "transactions",
            "revenue",
        )

    return reduce(DataFrame.unionByName, [repaired(key, table) for key, table in dimensions.items()])


def miskeyed_amounts(transactions: DataFrame, products: DataFrame, tolerance: int = 10) -> DataFrame:
    """Revenues keyed ten times too large or small, or with the wrong sign, and the likely right amount.

    A product's usual price is the median revenue per carton, and its spread
    the median distance from that, at least a hundredth of it.  A line further
    than ``tolerance`` spreads away is suspect; it is reported if one of
    ``FACTORS`` brings it back within that distance.  Medians are exact and
    taken over counts of equal prices, so a best-seller is no larger a group
    than its number of different prices.
    """
    price = rounded_ratio("revenue_ngn", "quantity", factor=1).cast("decimal(20,2)")
    sold = transactions.where("quantity > 0 AND revenue_ngn != 0").withColumn("price", price)
    known = products.select("product_id").where("product_id IS NOT NULL").distinct()
    prices = sold.groupBy("product_id", "price").agg(F.count("*").alias("n")).join(known, "product_id", "left_semi")

    def median(hundredths: Column) -> Column:
        # Twice the median of whole numbers is whole.
        return (2 * F.percentile(hundredths.cast("bigint"), F.lit(0.5), F.col("n"))).cast("decimal(20,0)")

    usual = prices.groupBy("product_id").agg((median(F.col("price") * 100) * F.expr("0.005BD")).alias("usual")).where("usual > 0")
    distance = F.abs(F.col("price") - F.col("usual"))
    spread = median(distance * 200) * F.expr("0.0025BD")
    spreads = prices.join(usual, "product_id").groupBy("product_id", "usual").agg(spread.alias("spread")).select(
        "product_id", "usual", (F.greatest("spread", F.col("usual") * F.expr("0.01BD")) * tolerance).alias("limit")
    )
    # Dividing by a factor is multiplying by its inverse, which keeps the figures exact.
    choices = [
        F.struct(F.abs(F.col("price") * F.expr(f"{inverse}BD") - F.col("usual")).cast("decimal(38,6)").alias("away"), F.lit(i).alias("i"))
        for i, inverse in enumerate(("0.1", "10.0", "-1.0"))
    ]
    suspect = sold.join(spreads, "product_id").where(distance > F.col("limit")).withColumn("best", F.least(*choices))
    tenth = rounded_ratio("revenue_ngn", F.lit(10), factor=1)
    likely = F.when(F.col("best.i") == 0, tenth).when(F.col("best.i") == 1, F.col("revenue_ngn") * 10).otherwise(-F.col("revenue_ngn"))
    factor = F.element_at(F.array(*[F.lit(f).cast("decimal(3,1)") for f in FACTORS]), F.col("best.i") + 1)
    return suspect.where("best.away <= limit").select(
        "transaction_id", "product_id", "revenue_ngn", factor.alias("factor"), likely.cast(TOTAL).alias("likely_revenue")
    )
