"""What moved the business from month to month, over the wide sales mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.columns import TOTAL, exact_sum, rounded_ratio

LEVELS = (("all", ()), ("region", ("region",)), ("category", ("category",)), ("region_category", ("region", "category")))


def business_kpis(sales: DataFrame) -> DataFrame:
    """Monthly KPIs with their trend, for the whole business and by region, category and both.

    Sales outside the calendar have no month and are left out.  A column that a
    level does not use is NULL there; where it is used, NULL is a group of its
    own.  The sales lines are read once: they are summed per distributor name
    first, and all levels are grouped from those sums.
    """
    keys = ["year", "month", "region", "category"]
    named = sales.where("year IS NOT NULL AND month IS NOT NULL").groupBy(*keys, "distributor_name").agg(
        F.count("*").alias("transactions"),
        F.count_if(F.col("transaction_status") == "Returned").alias("returned"),
        exact_sum("revenue_ngn").alias("revenue"),
        exact_sum("gross_profit_ngn").alias("gross_profit"),
    )
    grouped = named.groupingSets([["year", "month", *used] for _, used in LEVELS], *keys).agg(
        *[F.grouping(c).alias(f"without_{c}") for c in ("region", "category")],
        F.sum("transactions").alias("transactions"),
        F.count_distinct("distributor_name").alias("distributors"),
        F.sum("returned").alias("returned"),
        exact_sum("revenue").alias("revenue"),
        exact_sum("gross_profit").alias("gross_profit"),
    )
    level = F.lit(None)
    for name, used in LEVELS:
        flags = [F.col(f"without_{c}") == int(c not in used) for c in ("region", "category")]
        level = F.when(flags[0] & flags[1], name).otherwise(level)
    group = Window.partitionBy("level", "region", "category", "year").orderBy("month")
    same_month = Window.partitionBy("level", "region", "category", "month").orderBy("year").rangeBetween(-1, -1)
    return grouped.withColumn("level", level).select(
        "level",
        *keys,
        "transactions",
        "distributors",
        "revenue",
        "gross_profit",
        rounded_ratio("returned", "transactions").alias("returned_percent"),
        F.sum("revenue").over(group).cast(TOTAL).alias("revenue_to_date"),
        F.sum("revenue").over(same_month).cast(TOTAL).alias("revenue_year_ago"),
    )


def revenue_change_drivers(sales: DataFrame) -> DataFrame:
    """Each region's month-over-month revenue change, split into price, volume, mix and product range.

    Products sold in both months (with a positive quantity) carry the price
    effect, what they earned beyond last month's revenue per carton, and the
    volume effect, last month's revenue scaled to the new total quantity.  All
    other products make the range effect, and the mix effect is what remains,
    so the four add up exactly.  A month without sales in the month before it
    is not reported.

    Each product's sums count once for their own month and once for the next,
    so months meet in a grouping and not in a join.
    """
    period = (F.col("year") * 12 + F.col("month") - 1).alias("period")
    sums = sales.where("year IS NOT NULL AND month IS NOT NULL").groupBy("region", period, "product_name").agg(
        exact_sum("revenue_ngn").alias("r"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(38,0)").alias("q")
    )
    nothing = [F.lit(0).cast(TOTAL), F.lit(0).cast("decimal(38,0)")]
    now = sums.select("region", "period", "product_name", F.lit(True).alias("is_now"), F.col("r").alias("r1"), F.col("q").alias("q1"),
                      nothing[0].alias("r0"), nothing[1].alias("q0"))
    before = sums.select("region", F.col("period") + 1, "product_name", F.lit(False), nothing[0], nothing[1], "r", "q")
    products = now.union(before).groupBy("region", "period", "product_name").agg(
        F.max("is_now").alias("has_now"),
        F.min("is_now").alias("all_now"),
        *[F.sum(c).cast(TOTAL).alias(c) for c in ("r0", "r1")],
        *[F.sum(c).cast("decimal(38,0)").alias(c) for c in ("q0", "q1")],
    )
    goes_on = (F.col("q0") > 0) & (F.col("q1") > 0)
    price = rounded_ratio(F.col("r1") * F.col("q0") - F.col("r0") * F.col("q1"), "q0", factor=1)
    zero = F.lit(0).cast(TOTAL)

    def total(value: Column, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), zero).cast(TOTAL)

    regions = products.groupBy("region", "period").agg(
        F.max("has_now").alias("has_now"),
        F.min("all_now").alias("all_now"),
        total(F.col("r1") - F.col("r0"), F.lit(True)).alias("revenue_change"),
        total(price, goes_on).alias("price_effect"),
        total(F.col("r1") - F.col("r0"), ~goes_on).alias("range_effect"),
        total(F.col("r0"), goes_on).alias("r0"),
        *[F.coalesce(F.sum(F.when(goes_on, F.col(c))), F.lit(0)).cast("decimal(38,0)").alias(c) for c in ("q0", "q1")],
    )
    volume = F.coalesce(rounded_ratio(F.col("r0") * (F.col("q1") - F.col("q0")), "q0", factor=1), zero)
    split = regions.where("has_now AND NOT all_now").withColumn("volume_effect", volume)
    rest = F.col("revenue_change") - F.col("price_effect") - F.col("volume_effect") - F.col("range_effect")
    return split.select(
        "region",
        F.floor(F.col("period") / 12).alias("year"),
        (F.col("period") % 12 + 1).alias("month"),
        "revenue_change",
        "price_effect",
        "volume_effect",
        rest.cast(TOTAL).alias("mix_effect"),
        "range_effect",
    )
