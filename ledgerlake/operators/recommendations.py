"""Products that a distributor is likely to buy next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.staging import UNKNOWN_DISTRIBUTOR_ID
from ledgerlake.session import reliable_checkpoint

# A distributor's own taste in categories weighs as much as everybody's once it has bought this many products.
TRUST = 100


def product_recommendations(
    transactions: DataFrame, products: DataFrame, distributors: DataFrame, cutoff: dt.date, count: int = 5, trust: int = TRUST
) -> DataFrame:
    """The ``count`` active products that each distributor has not bought before ``cutoff`` and is likeliest to buy.

    ``score`` is the chance that the distributor's next new product is of the
    category, by its own purchases and everybody's, times the product's share
    of the category's buyers.  Only known distributors with sales before
    ``cutoff`` get a list, which is shorter if they lack fewer products.

    Within a category all distributors have the same order of products.  One
    that has bought n of them therefore finds its best ``count`` new ones among
    the first n + ``count``, so the work grows with the purchases and not with
    distributors times products.
    """
    known = distributors.where(F.col("distributor_id") != UNKNOWN_DISTRIBUTOR_ID).select("distributor_id")
    past = transactions.where(F.col("transaction_date") < F.lit(cutoff)).select("distributor_id", "product_id").distinct()
    bought = reliable_checkpoint(past.join(known, "distributor_id", "left_semi"))

    buyers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    catalogue = products.where("product_id IS NOT NULL").groupBy("product_id").agg(
        F.coalesce(F.min("category"), F.lit("")).alias("category"), F.max("is_active").alias("is_active")
    )
    best_first = Window.partitionBy("category").orderBy(F.desc("buyers"), "product_id")
    shelf = reliable_checkpoint(
        catalogue.where("is_active").join(buyers, "product_id", "left").fillna(0, "buyers").withColumn("place", F.row_number().over(best_first))
    )
    categories = shelf.groupBy("category").agg(F.count("*").alias("products"), F.sum(F.col("buyers") + 1).alias("weight"))
    # One small row per category.
    all_categories = categories.agg(F.collect_list(F.struct("category", "products", "weight"))).scalar()
    all_weights = categories.agg(F.sum("weight")).scalar()

    has = bought.join(shelf, "product_id").select("distributor_id", "category", "place")
    per_category = has.groupBy("distributor_id", "category").agg(F.count("*").alias("has"))
    per_distributor = bought.groupBy("distributor_id").agg(F.count("product_id").alias("has_in_all"))
    tastes = per_distributor.select("*", F.inline(all_categories)).join(per_category, ["distributor_id", "category"], "left").fillna(0, "has")
    taste = (F.col("has") + trust * F.col("weight") / all_weights) / (F.col("has_in_all") + trust)
    places = F.explode(F.sequence(F.lit(1), F.least(F.col("has") + count, "products").cast("int")))
    candidates = tastes.select("distributor_id", "category", "weight", taste.alias("taste"), places.alias("place")).join(
        has, ["distributor_id", "category", "place"], "left_anti"
    )
    scored = candidates.join(shelf, ["category", "place"]).withColumn("score", F.col("taste") * (F.col("buyers") + 1) / F.col("weight"))
    likeliest = Window.partitionBy("distributor_id").orderBy(F.desc("score"), "product_id")
    ranked = scored.withColumn("rank", F.row_number().over(likeliest)).where(F.col("rank") <= count)
    return ranked.select("distributor_id", "rank", "product_id", "score")
