"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored


def _linked_to_least(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node near it."""
    around = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = around.groupBy("high").agg(F.min("low").alias("least"))
    least = least.select("high", F.least("high", "least").alias("least"))
    return around.join(least, "high").filter("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))


def _linked_below(pairs: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    least = pairs.groupBy("high").agg(F.min("low").alias("least"))
    joined = pairs.join(least, "high").filter("low > least")
    return joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
        least.withColumnRenamed("least", "low")
    )


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row (node, component) per node that has a link to another node.

    ``component`` is the least node that can be reached.  Both kinds of
    relinking keep components intact and turn them into stars in a number of
    passes that grows with the logarithm of their size.  Every pass is a few
    grouped joins; nothing is gathered outside them.
    """
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    pairs = stored(pairs.filter("high > low").distinct(), "links")
    state = None
    while True:
        found = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = found
        pairs = stored(_linked_below(_linked_to_least(pairs)).distinct(), "links")
