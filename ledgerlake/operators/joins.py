"""Joins of the large fact table to dimension tables.

Spark chooses between a broadcast and a shuffle from the sizes it meets at run
time, and splits shuffle partitions that a frequent key has swollen.  What it
cannot know is that a NULL key never matches: rows without a key would all be
sent to one task only to find nothing.  They are spread over many instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks over which the rows without a key are spread.
NULL_KEY_TASKS = 200


def join_dimension(
    fact: DataFrame, dimension: DataFrame, fact_key: str, dim_key: str, how: str = "left", spread_by: str | None = None
) -> DataFrame:
    """Join the fact to a dimension on one key, whose NULLs match nothing.

    Rows without a key are spread by the column ``spread_by``, which should be
    one that the query reads anyway and that tells rows apart.
    """
    condition = F.col(fact_key) == F.col(dim_key)
    if spread_by is None:
        return fact.join(dimension, condition, how)
    row = F.pmod(F.xxhash64(spread_by), F.lit(NULL_KEY_TASKS)).cast("bigint")
    fact = fact.withColumn("__spread", F.when(F.col(fact_key).isNull(), row).otherwise(F.lit(0)))
    # Always 0, but not as a literal, which Spark would take out of the join's keys.
    dimension = dimension.withColumn("__dim_spread", F.pmod(F.xxhash64(dim_key), F.lit(1)).cast("bigint"))
    joined = fact.join(dimension, condition & (F.col("__spread") == F.col("__dim_spread")), how)
    return joined.drop("__spread", "__dim_spread")
