"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.staging import UNKNOWN_DISTRIBUTOR_ID

# Products of a basket that one task pairs with all others of it.
SHARE = 200


def product_affinity(transactions: DataFrame, share: int = SHARE) -> DataFrame:
    """Pairs of products that distributors buy on one day, and how much more often than by chance.

    A basket is what one known distributor buys on one day, each product once.
    ``lift`` compares the baskets that hold both products with the number to
    expect if they were bought independently.  A large basket is split: its
    products fall into shares of about ``share``, and each share is paired with
    the whole basket on its own, so no task holds all pairs of a basket.
    """
    basket = ["distributor_id", "transaction_date"]
    items = (
        transactions.where(F.col("distributor_id") != UNKNOWN_DISTRIBUTOR_ID)
        .where("transaction_date IS NOT NULL AND product_id IS NOT NULL")
        .select(*basket, "product_id")
        .distinct()
        .withColumn("size", F.count("*").over(Window.partitionBy(*basket)))
        .withColumn("shares", F.ceil(F.col("size") / share))
    )
    held = items.groupBy("product_id").agg(F.count("*").alias("baskets"))
    several = items.where("size > 1")
    first = several.select(*basket, F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), "shares").alias("part"))
    second = several.select(*basket, F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("part"))
    pairs = (
        first.join(second, [*basket, "part"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("baskets_both"))
    )
    all_baskets = items.select(*basket).distinct().agg(F.count("*").cast("double")).scalar()
    for side in ("a", "b"):
        pairs = pairs.join(held.select(F.col("product_id").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}")), f"product_{side}")
    return pairs.select(
        "product_a",
        "product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        (F.col("baskets_both") * all_baskets / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
    )
