"""Business questions over the sales mart and the staged tables.

Every report aggregates before it joins or windows: sums and counts are
computed with partial (map-side) aggregation, so a skewed key such as one
large key account is combined inside each task before any shuffle, and
windows run over aggregated groups (months, products), never over sales
lines.  Totals are exact decimals; percentages are rounded exactly, halves
away from zero (see ``rounded_ratio``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.columns import TOTAL, calendar_day, exact_sum, rounded_ratio
from ledgerlake.operators.ordering import equal_size_bucket, running_totals
from ledgerlake.operators.staging import UNKNOWN_DISTRIBUTOR_ID, zero_filled_money
from ledgerlake.session import reliable_checkpoint

RETURNED = "Returned"


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL keys match each other, keeping one copy of each key."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    condition = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        condition = part if condition is None else condition & part
    return left.join(renamed, condition, how).drop(*[f"__r_{k}" for k in keys])


# --- the five original business questions ---------------------------------


def top_products_by_year(sales: DataFrame, year: int = 2025, k: int = 5) -> DataFrame:
    """The ``k`` product names with the most revenue in ``year``, returned sales included."""
    return (
        sales.where(F.col("year") == year)
        .groupBy("product_name")
        .agg(exact_sum("revenue_ngn").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_name"))
        .limit(k)
    )


def top_region_growth(sales: DataFrame, year: int = 2025, quarter: int = 3, k: int = 1) -> DataFrame:
    """The region and month with the highest month-over-month growth inside one quarter.

    Each month is compared with the nearest earlier month of the same quarter
    that has sales in the region; months with no predecessor or a zero
    predecessor are skipped.  Ties go to the lower region, then month.
    """
    monthly = (
        sales.where((F.col("year") == year) & (F.col("quarter") == quarter))
        .groupBy("region", "month")
        .agg(exact_sum("revenue_ngn").alias("monthly_revenue"))
    )
    in_region = Window.partitionBy("region").orderBy(F.asc_nulls_last("month"))
    growth = monthly.withColumn("previous_month_revenue", F.lag("monthly_revenue").over(in_region))
    growth = growth.where(F.col("previous_month_revenue").isNotNull() & (F.col("previous_month_revenue") != 0))
    growth = growth.withColumn(
        "revenue_growth_percent",
        rounded_ratio(F.col("monthly_revenue") - F.col("previous_month_revenue"), "previous_month_revenue"),
    )
    return growth.orderBy(
        F.desc_nulls_last("revenue_growth_percent"), F.asc_nulls_last("region"), F.asc_nulls_last("month")
    ).limit(k).select("region", "month", "monthly_revenue", "previous_month_revenue", "revenue_growth_percent")


def salesperson_target_achievement(targets: DataFrame, salespersons: DataFrame) -> DataFrame:
    """Mean achievement per salesperson name over all target months, highest first.

    Inputs are ``stg_targets`` and ``stg_salespersons``.  The mean skips NULL
    percentages and is NULL when all are NULL; such names sort first.
    """
    roster = salespersons.select("salesperson_id", "salesperson_name")
    joined = targets.select("salesperson_id", "achievement_pct").join(roster, "salesperson_id", "inner")
    return (
        joined.groupBy("salesperson_name")
        .agg(F.sum("achievement_pct").alias("s"), F.count("achievement_pct").alias("n"))
        .select(
            "salesperson_name",
            rounded_ratio("s", "n", factor=1).alias("average_target_achievement_percent"),
        )
        .orderBy(F.desc_nulls_first("average_target_achievement_percent"), F.asc_nulls_last("salesperson_name"))
    )


def distributor_return_rates(sales: DataFrame, status: str = RETURNED) -> DataFrame:
    """Share of returned transactions for every distributor name (case-sensitive status match)."""
    return (
        sales.groupBy("distributor_name")
        .agg(
            F.count(F.lit(1)).alias("total_transactions"),
            F.count_if(F.col("transaction_status") == status).alias("returned_transactions"),
        )
        .withColumn("return_rate_percent", rounded_ratio("returned_transactions", "total_transactions"))
    )


def top_distributor_return_rate(sales: DataFrame, status: str = RETURNED, k: int = 1) -> DataFrame:
    """The ``k`` distributor names with the highest rounded return rate; ties by name."""
    return (
        distributor_return_rates(sales, status)
        .orderBy(F.desc_nulls_last("return_rate_percent"), F.asc_nulls_last("distributor_name"))
        .limit(k)
    )


def rolling_category_revenue(sales: DataFrame, n: int = 3) -> DataFrame:
    """Monthly revenue per category with the mean of that month and up to ``n - 1`` earlier months with sales.

    Dates outside the calendar form a NULL month, which sorts last within its
    category, so it never disturbs the averages of the real months.
    """
    monthly = sales.groupBy("year", "month", "category").agg(exact_sum("revenue_ngn").alias("monthly_revenue"))
    frame = (
        Window.partitionBy("category")
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
        .rowsBetween(-(n - 1), 0)
    )
    return monthly.select(
        "year",
        "month",
        "category",
        "monthly_revenue",
        rounded_ratio(F.sum("monthly_revenue").over(frame), F.count("monthly_revenue").over(frame), factor=1).alias(
            "rolling_3_month_revenue"
        ),
    ).orderBy(F.asc_nulls_last("category"), F.asc_nulls_last("year"), F.asc_nulls_last("month"))


# --- revenue breakdowns over the mart --------------------------------------


def monthly_revenue_by_region(sales: DataFrame) -> DataFrame:
    """Transactions, revenue and gross profit per calendar month and distributor region."""
    return sales.groupBy("year", "month", "region").agg(
        F.count(F.lit(1)).alias("transactions"),
        exact_sum("revenue_ngn").alias("revenue"),
        exact_sum("gross_profit_ngn").alias("gross_profit"),
    )


def region_month_growth(sales: DataFrame) -> DataFrame:
    """Growth of each region's monthly revenue over the true preceding calendar month.

    The previous month is found by joining each month to the month before it
    (December before January), so a month without sales yields NULL rather
    than an older month.
    """
    monthly = (
        sales.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("region", "year", "month")
        .agg(exact_sum("revenue_ngn").alias("monthly_revenue"))
        .withColumn("__m", F.col("year") * 12 + F.col("month") - 1)
    )
    previous = monthly.select(
        F.col("region").alias("p_region"),
        (F.col("__m") + 1).alias("p_next"),
        F.col("monthly_revenue").alias("previous_month_revenue"),
    )
    joined = monthly.join(
        previous,
        F.col("region").eqNullSafe(F.col("p_region")) & (F.col("__m") == F.col("p_next")),
        "left",
    )
    return joined.select(
        "region",
        "year",
        "month",
        "monthly_revenue",
        "previous_month_revenue",
        rounded_ratio(F.col("monthly_revenue") - F.col("previous_month_revenue"), "previous_month_revenue").alias(
            "revenue_growth_percent"
        ),
    )


def payment_method_mix(sales: DataFrame) -> DataFrame:
    """Transactions, revenue and share of the month's revenue per payment method text."""
    grouped = (
        sales.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month", "payment_method")
        .agg(F.count(F.lit(1)).alias("transactions"), exact_sum("revenue_ngn").alias("revenue"))
    )
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return grouped.withColumn("share_percent", rounded_ratio("revenue", month_total))


def delivery_backlog_by_region(sales: DataFrame) -> DataFrame:
    """Open deliveries per region and delivery status: not 'Delivered' (NULL is open), not cancelled."""
    open_rows = sales.where(
        ~F.col("delivery_status").eqNullSafe("Delivered") & ~F.col("transaction_status").eqNullSafe("Cancelled")
    )
    return open_rows.groupBy("region", "delivery_status").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        exact_sum("revenue_ngn").alias("revenue"),
        F.min("transaction_date").alias("oldest_date"),
    )


def top_products_per_category(sales: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling product names by revenue within each category and year."""
    grouped = (
        sales.where(F.col("year").isNotNull())
        .groupBy("year", "category", "product_name")
        .agg(exact_sum("revenue_ngn").alias("total_revenue"))
    )
    order = Window.partitionBy("year", "category").orderBy(
        F.desc_nulls_last("total_revenue"), F.asc_nulls_last("product_name")
    )
    return (
        grouped.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("year", "category", "rank", "product_name", "total_revenue")
    )


def category_year_over_year(sales: DataFrame, base_year: int = 2024, current_year: int = 2025) -> DataFrame:
    """Revenue per category in two years and the growth from the base year."""
    zero = F.lit(0).cast(TOTAL)
    grouped = (
        sales.where(F.col("year").isin(base_year, current_year))
        .groupBy("category")
        .agg(
            F.sum(F.when(F.col("year") == base_year, F.col("revenue_ngn"))).cast(TOTAL).alias("b"),
            F.sum(F.when(F.col("year") == current_year, F.col("revenue_ngn"))).cast(TOTAL).alias("c"),
        )
    )
    base = F.coalesce(F.col("b"), zero)
    current = F.coalesce(F.col("c"), zero)
    return grouped.select(
        "category",
        base.alias("revenue_base"),
        current.alias("revenue_current"),
        rounded_ratio(current - base, base).alias("growth_percent"),
    )


def category_gross_margin(sales: DataFrame) -> DataFrame:
    """Revenue, cost, gross profit and margin per category and year, amounts as recorded."""
    return (
        sales.groupBy("year", "category")
        .agg(
            exact_sum("revenue_ngn").alias("revenue"),
            exact_sum("cogs_ngn").alias("cogs"),
            exact_sum("gross_profit_ngn").alias("gross_profit"),
        )
        .withColumn("margin_percent", rounded_ratio("gross_profit", "revenue"))
    )


def salesperson_leaderboard(sales: DataFrame) -> DataFrame:
    """Rank salespersons by monthly revenue within their team; ties share a rank."""
    grouped = (
        sales.where(F.col("salesperson_id").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month", "team", "salesperson_id", "salesperson_name")
        .agg(exact_sum("revenue_ngn").alias("revenue"))
    )
    order = Window.partitionBy("year", "month", "team").orderBy(F.desc_nulls_last("revenue"))
    return grouped.withColumn("rank", F.rank().over(order).cast("int"))


def distributor_rank_in_region(sales: DataFrame) -> DataFrame:
    """Rank distributor names by revenue within each region, with each name's share of the region.

    A region can hold a large part of all distributors, so the rank is not a
    window over the region: distinct revenue levels are numbered in parallel
    (``running_totals``) and a name's rank is one plus the number of names on
    strictly higher levels.
    """
    # One row per name: materialised once so the sales lines are read once.
    names = reliable_checkpoint(
        sales.groupBy("region", "distributor_name").agg(
            F.count(F.lit(1)).alias("transactions"), exact_sum("revenue_ngn").alias("total_revenue")
        )
    )
    levels = names.groupBy("region", "total_revenue").agg(F.count(F.lit(1)).alias("names_on_level"))
    levels = running_totals(
        levels,
        order=[F.desc_nulls_last("total_revenue")],
        group=["region"],
        weight="names_on_level",
        before="names_above",
    )
    levels = levels.select("region", "total_revenue", (F.col("names_above") + 1).cast("int").alias("rank"))
    region_totals = names.groupBy("region").agg(F.sum("total_revenue").alias("region_revenue"))
    ranked = _null_safe_join(names, levels, ["region", "total_revenue"])
    ranked = _null_safe_join(ranked, region_totals, ["region"])
    return ranked.select(
        "region",
        "distributor_name",
        "transactions",
        "total_revenue",
        "rank",
        rounded_ratio("total_revenue", "region_revenue").alias("share_percent"),
    )


# --- reports over staged tables --------------------------------------------


def _daily(transactions: DataFrame) -> DataFrame:
    """Staged transactions pre-aggregated per day: the calendar joins then touch a few hundred rows."""
    return transactions.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("revenue_ngn").alias("revenue")
    )


def weekday_weekend_revenue(transactions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue per calendar day on weekdays and weekends, per year; days without sales count."""
    daily = _daily(transactions)
    days = calendar.select("date", "year", "is_weekend")
    joined = days.join(daily, days["date"] == daily["transaction_date"], "left")
    grouped = joined.groupBy("year", "is_weekend").agg(
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("long").alias("transactions"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue"),
        F.count(F.lit(1)).alias("days"),
    )
    return grouped.withColumn("revenue_per_day", rounded_ratio("revenue", "days", factor=1))


def month_end_revenue_share(transactions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Share of each calendar month's revenue booked on the month-end day."""
    daily = _daily(transactions)
    days = calendar.select("date", "year", "month", "is_month_end")
    joined = days.join(daily, days["date"] == daily["transaction_date"], "inner")
    grouped = joined.groupBy("year", "month").agg(
        F.sum("revenue").cast(TOTAL).alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("is_month_end"), F.col("revenue"))), F.lit(0)).cast(TOTAL).alias(
            "month_end_revenue"
        ),
    )
    return grouped.withColumn("month_end_share_percent", rounded_ratio("month_end_revenue", "revenue"))


def discount_band_summary(transactions: DataFrame) -> DataFrame:
    """Volume, revenue, discount given and gross profit per discount percentage (0 = none)."""
    return transactions.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("long").alias("quantity"),
        exact_sum("revenue_ngn").alias("revenue"),
        exact_sum("discount_amount_ngn").alias("discount_amount"),
        exact_sum("gross_profit_ngn").alias("gross_profit"),
    )


def _per_distributor(transactions: DataFrame) -> DataFrame:
    """Sales pre-aggregated per distributor id, which absorbs the skew of large key accounts."""
    return transactions.groupBy("distributor_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue_ngn").alias("rev")
    )


def outlet_type_summary(transactions: DataFrame, distributors: DataFrame) -> DataFrame:
    """Selling distributors, transactions, revenue and mean line revenue per outlet type and region."""
    per_id = _per_distributor(transactions)
    dims = distributors.select("distributor_id", "outlet_type", "region")
    joined = per_id.join(dims, "distributor_id", "inner")
    grouped = joined.groupBy("outlet_type", "region").agg(
        F.count_distinct("distributor_id").alias("distributors"),
        F.sum("n").cast("long").alias("transactions"),
        F.sum("rev").cast(TOTAL).alias("revenue"),
    )
    return grouped.withColumn("mean_revenue", rounded_ratio("revenue", "transactions", factor=1))


def onboarding_cohort_revenue(transactions: DataFrame, distributors: DataFrame) -> DataFrame:
    """Revenue per onboarding-year cohort of distributors and sales year."""
    cohorts = (
        distributors.where(F.col("onboarding_date").isNotNull() & F.col("distributor_id").isNotNull())
        .groupBy("distributor_id")
        .agg(F.year(F.min("onboarding_date")).alias("cohort_year"))
    )
    per_id_year = transactions.groupBy("distributor_id", F.year("transaction_date").alias("sales_year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue_ngn").alias("rev")
    )
    joined = per_id_year.join(cohorts, "distributor_id", "inner")
    return joined.groupBy("cohort_year", "sales_year").agg(
        F.count_distinct("distributor_id").alias("distributors"),
        F.sum("n").cast("long").alias("transactions"),
        F.sum("rev").cast(TOTAL).alias("revenue"),
    ).select(
        F.col("cohort_year").cast("int"),
        F.col("sales_year").cast("int"),
        "distributors",
        "transactions",
        "revenue",
    )


def inactive_product_sales(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Sales of product ids whose every catalogue row is marked inactive."""
    inactive = (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("is_active") == F.lit(False)).alias("inactive_rows"),
            F.min("product_name").alias("product_name"),
        )
        .where(F.col("rows") == F.col("inactive_rows"))
        .select("product_id", "product_name")
    )
    sold = transactions.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        exact_sum("revenue_ngn").alias("revenue"),
        F.min("transaction_date").alias("first_sale"),
        F.max("transaction_date").alias("last_sale"),
    )
    return sold.join(inactive, "product_id", "inner").select(
        "product_id", "product_name", "transactions", "revenue", "first_sale", "last_sale"
    )


def dormant_distributors(
    transactions: DataFrame, distributors: DataFrame, as_of: str | dt.date = "2025-12-31", days: int = 90
) -> DataFrame:
    """Active distributors whose last sale up to ``as_of`` lies more than ``days`` days back."""
    as_of_day = F.lit(str(as_of)).cast(T.DateType())
    active = (
        distributors.where((F.col("is_active") == F.lit(True)) & (F.col("distributor_id") != "UNKNOWN"))
        .select("distributor_id")
        .distinct()
    )
    sales = (
        transactions.where(F.col("transaction_date") <= as_of_day)
        .groupBy("distributor_id")
        .agg(F.max("transaction_date").alias("last_sale"), exact_sum("revenue_ngn").alias("lifetime_revenue"))
    )
    joined = sales.join(active, "distributor_id", "inner")
    return joined.select(
        "distributor_id",
        "last_sale",
        F.datediff(as_of_day, F.col("last_sale")).cast("int").alias("days_since"),
        "lifetime_revenue",
    ).where(F.col("days_since") > days)


def product_abc_classes(transactions: DataFrame, year: int = 2025) -> DataFrame:
    """Class A, B or C for each product by the share of the year's revenue ranked above it.

    ``before_percent`` is the revenue of all higher-ranked products over the
    year's total.  The running total is computed in parallel by range
    partitioning, not by a window over all products in one task.
    """
    per_product = (
        transactions.where(F.col("product_id").isNotNull() & (F.year("transaction_date") == year))
        .groupBy("product_id")
        .agg(exact_sum("revenue_ngn").alias("revenue"))
    )
    per_product = reliable_checkpoint(per_product)
    total = per_product.agg(F.sum("revenue")).first()[0]
    ranked = running_totals(
        per_product,
        order=[F.desc_nulls_last("revenue"), F.asc("product_id")],
        weight="revenue",
        before="before_revenue",
    ).withColumn("total", F.lit(total).cast(TOTAL))
    before_percent = rounded_ratio("before_revenue", "total")
    return ranked.select(
        "product_id",
        "revenue",
        before_percent.alias("before_percent"),
        F.when(before_percent < 80, "A").when(before_percent < 95, "B").otherwise("C").alias("class"),
    )


def distributor_rfm_scores(transactions: DataFrame, as_of: str | dt.date = "2025-12-31") -> DataFrame:
    """Recency, frequency and monetary quintile scores per distributor id (5 is best).

    Each score splits the ids in its order into five groups whose sizes
    differ by at most one, earlier groups larger.  Positions come from
    ``running_totals``, so no step holds all distributors in one task.
    """
    as_of_day = F.lit(str(as_of)).cast(T.DateType())
    base = (
        transactions.where(F.col("transaction_date") <= as_of_day)
        .groupBy("distributor_id")
        .agg(
            F.datediff(as_of_day, F.max("transaction_date")).cast("int").alias("recency_days"),
            F.count(F.lit(1)).alias("frequency"),
            exact_sum("revenue_ngn").alias("monetary"),
        )
    )
    base = reliable_checkpoint(base)
    total = F.lit(base.count())
    scored = base
    for name, order in (
        ("r_score", [F.desc_nulls_last("recency_days"), F.asc_nulls_last("distributor_id")]),
        ("f_score", [F.asc_nulls_first("frequency"), F.asc_nulls_last("distributor_id")]),
        ("m_score", [F.asc_nulls_first("monetary"), F.asc_nulls_last("distributor_id")]),
    ):
        positioned = running_totals(scored, order=order, position="__pos")
        scored = positioned.withColumn(name, equal_size_bucket(F.col("__pos"), total, 5)).drop("__pos")
    return scored.select("distributor_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def salesperson_monthly_actuals(transactions: DataFrame) -> DataFrame:
    """Revenue and transactions per salesperson id and calendar month of the sale date."""
    return (
        transactions.where(F.col("salesperson_id").isNotNull())
        .groupBy(
            "salesperson_id",
            F.year("transaction_date").alias("year"),
            F.month("transaction_date").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("transactions"), exact_sum("revenue_ngn").alias("revenue"))
    )


def target_actual_reconciliation(targets: DataFrame, transactions: DataFrame, with_region: bool = False) -> DataFrame:
    """Each target record's reported actual beside the revenue its transactions show.

    With ``with_region`` the record's region is kept as ``__region``.
    """
    actuals = salesperson_monthly_actuals(transactions).select(
        F.col("salesperson_id").alias("a_id"),
        F.col("year").cast("long").alias("a_year"),
        F.col("month").cast("long").alias("a_month"),
        F.col("revenue").alias("a_revenue"),
    )
    joined = targets.join(
        actuals,
        (F.col("salesperson_id") == F.col("a_id"))
        & (F.col("year") == F.col("a_year"))
        & (F.col("month") == F.col("a_month")),
        "left",
    )
    transaction_revenue = F.coalesce(F.col("a_revenue"), F.lit(0).cast(TOTAL)).cast(TOTAL)
    return joined.select(
        "record_id",
        "salesperson_id",
        "year",
        "month",
        "target_revenue_ngn",
        "actual_revenue_ngn",
        transaction_revenue.alias("transaction_revenue_ngn"),
        (F.col("actual_revenue_ngn") - transaction_revenue).cast(TOTAL).alias("difference_ngn"),
        *([F.col("region").alias("__region")] if with_region else []),
    )


def category_return_trend(sales: DataFrame, status: str = RETURNED) -> DataFrame:
    """Returned lines and revenue per category and calendar month, with the returned share of revenue."""
    returned = F.col("transaction_status") == status
    grouped = (
        sales.where(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month", "category")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(returned).alias("returned_transactions"),
            exact_sum("revenue_ngn").alias("revenue"),
            F.coalesce(F.sum(F.when(returned, F.col("revenue_ngn"))), F.lit(0)).cast(TOTAL).alias("returned_revenue"),
        )
    )
    return grouped.withColumn("returned_revenue_percent", rounded_ratio("returned_revenue", "revenue"))


def product_price_realisation(transactions: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue realised against the catalogue price per product and calendar month of the sale.

    The catalogue price of an id is the least non-NULL price among its
    catalogue rows.  Only lines with a quantity and a catalogue price count;
    ``realisation_percent`` is revenue over quantity times catalogue price.
    """
    prices = (
        products.where(F.col("product_id").isNotNull() & F.col("unit_price_ngn").isNotNull())
        .groupBy("product_id")
        .agg(F.min("unit_price_ngn").alias("catalogue_price"))
    )
    lines = transactions.where(F.col("quantity").isNotNull()).join(prices, "product_id", "inner")
    grouped = lines.groupBy(
        "product_id",
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("long").alias("quantity"),
        exact_sum("revenue_ngn").alias("revenue"),
        F.sum(F.col("quantity") * F.col("catalogue_price")).cast(TOTAL).alias("catalogue_revenue"),
    )
    return grouped.withColumn("realisation_percent", rounded_ratio("revenue", "catalogue_revenue"))


def distributor_monthly_retention(transactions: DataFrame) -> DataFrame:
    """Selling distributors per calendar month and how many of the previous month's sellers sold again.

    Sales are first reduced to distinct (distributor, month) pairs; each pair
    is then joined to the same distributor's pair of the month before.
    """
    active = (
        transactions.where(F.col("transaction_date").isNotNull())
        .select("distributor_id", (F.year("transaction_date") * 12 + F.month("transaction_date") - 1).alias("m"))
        .distinct()
    )
    previous = active.select(F.col("distributor_id").alias("p_id"), (F.col("m") + 1).alias("p_next"))
    flagged = active.join(
        previous, (F.col("distributor_id") == F.col("p_id")) & (F.col("m") == F.col("p_next")), "left"
    )
    per_month = flagged.groupBy("m").agg(
        F.count(F.lit(1)).alias("active_distributors"),
        F.count("p_id").alias("retained_distributors"),
    )
    before = per_month.select((F.col("m") + 1).alias("__m"), F.col("active_distributors").alias("previous_active"))
    joined = per_month.join(before, F.col("m") == F.col("__m"), "left")
    return joined.select(
        (F.floor(F.col("m") / 12)).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        "active_distributors",
        "retained_distributors",
        F.coalesce(F.col("previous_active"), F.lit(0)).cast("long").alias("previous_active"),
        rounded_ratio("retained_distributors", "previous_active").alias("retention_percent"),
    )


def region_quarter_target_attainment(targets: DataFrame, transactions: DataFrame) -> DataFrame:
    """Targets, reported actuals and transaction revenue per target region and calendar quarter.

    Built on ``target_actual_reconciliation`` (one row per target record, with
    the revenue its salesperson's transactions show for that month).  Sums
    skip missing amounts; both attainment percentages are over the summed
    target and NULL when it is 0.
    """
    records = (
        target_actual_reconciliation(targets, transactions, with_region=True)
        .withColumnRenamed("__region", "region")
        .withColumn("quarter", F.floor((F.col("month") - 1) / 3).cast("long") + 1)
    )
    # A salesperson's month may have several records, but its sales count once.
    same_month = Window.partitionBy("salesperson_id", "year", "month").orderBy(F.col("region").asc_nulls_last(), "record_id")
    first = F.row_number().over(same_month) == 1
    records = records.withColumn("transaction_revenue_ngn", F.when(first, F.col("transaction_revenue_ngn")).otherwise(0))
    grouped = records.groupBy("region", "year", "quarter").agg(
        F.count(F.lit(1)).alias("target_records"),
        exact_sum("target_revenue_ngn").alias("target_revenue"),
        exact_sum("actual_revenue_ngn").alias("reported_revenue"),
        exact_sum("transaction_revenue_ngn").alias("transaction_revenue"),
    )
    return grouped.select(
        "region",
        "year",
        "quarter",
        "target_records",
        "target_revenue",
        "reported_revenue",
        "transaction_revenue",
        rounded_ratio("reported_revenue", "target_revenue").alias("reported_attainment_percent"),
        rounded_ratio("transaction_revenue", "target_revenue").alias("transaction_attainment_percent"),
    )


def distributor_churn_by_region(
    transactions: DataFrame, distributors: DataFrame, until: dt.date = dt.date(2025, 12, 31)
) -> DataFrame:
    """Selling distributors per region and month, how many never sold again, and their revenue in that month.

    Sales after ``until`` are left out, and a last sale in its month is no
    churn yet.  A distributor listed in several regions counts in the first by
    name.  Sales without a listed distributor are left out.
    """
    regions = (
        distributors.where(F.col("distributor_id") != UNKNOWN_DISTRIBUTOR_ID)
        .groupBy("distributor_id")
        .agg(F.min("region").alias("region"))
    )
    months = (
        transactions.where(F.col("transaction_date") <= F.lit(until))
        .groupBy("distributor_id", F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"))
        .agg(exact_sum("revenue_ngn").alias("revenue"))
    )
    month = F.struct("year", "month")
    last = F.max(month).over(Window.partitionBy("distributor_id"))
    is_open = (F.col("year") == until.year) & (F.col("month") == until.month)
    flagged = months.withColumn("churns", (last == month) & ~is_open).join(regions, "distributor_id")
    grouped = flagged.groupBy("region", "year", "month").agg(
        F.count(F.lit(1)).alias("sellers"),
        F.count_if("churns").alias("churned"),
        F.coalesce(exact_sum(F.when(F.col("churns"), F.col("revenue"))), F.lit(0)).cast(TOTAL).alias("lost_revenue"),
    )
    churn_percent = rounded_ratio("churned", "sellers").alias("churn_percent")
    return grouped.select("region", "year", "month", "sellers", "churned", churn_percent, "lost_revenue")


def late_arrival_report(deliveries: DataFrame, days: int = 14) -> DataFrame:
    """Transactions first delivered more than ``days`` days after their date, per load and month of the sale.

    ``revenue_before`` is what earlier loads had brought for that month, so the
    report shows by how much a load restates it.  Later deliveries of the same
    transaction id do not count.
    """
    others = [c for c in deliveries.columns if c not in ("load_id", "transaction_id")]
    first = (
        deliveries.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min(F.struct(F.to_date("loaded_at").alias("load_date"), "load_id", *others)).alias("first"))
        .select("first.*")
    )
    day = calendar_day("transaction_date")
    is_late = F.date_diff("load_date", day) > days
    loads = (
        first.where(day.isNotNull())
        .withColumn("amount", zero_filled_money("revenue_ngn"))
        .groupBy("load_id", "load_date", F.year(day).alias("year"), F.month(day).alias("month"))
        .agg(
            F.count_if(is_late).alias("transactions"),
            exact_sum(F.when(is_late, F.col("amount"))).alias("revenue"),
            exact_sum("amount").alias("all_revenue"),
        )
    )
    # One row per load and month, so a month's window is as long as the number of loads.
    earlier = Window.partitionBy("year", "month").orderBy("load_date", "load_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        loads.withColumn("month_closed", F.last_day(F.make_date("year", "month", F.lit(1))) < F.col("load_date"))
        .withColumn("revenue_before", F.coalesce(F.sum("all_revenue").over(earlier), F.lit(0)).cast(TOTAL))
        .where("transactions > 0")
        .drop("all_revenue")
    )


def layer_revenue_reconciliation(raw_transactions: DataFrame, sales: DataFrame) -> DataFrame:
    """Rows and revenue per month in the raw sheet, the staged table and the sales mart.

    Shows what staging drops (rows without an id) and what the mart counts more
    than once (sales whose product, distributor or salesperson is listed again).
    """
    amount, has_id = zero_filled_money("revenue_ngn"), F.col("transaction_id").isNotNull()
    month = [F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month")]
    raw = raw_transactions.groupBy(*month).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        exact_sum(amount).alias("raw_revenue"),
        exact_sum(F.when(~has_id, amount)).alias("dropped_revenue"),
        F.count_if(has_id).alias("staged_rows"),
        exact_sum(F.when(has_id, amount)).alias("staged_revenue"),
    )
    # The mart has a year and month of its own, from the calendar sheet.
    mart = sales.select("transaction_date", "revenue_ngn").groupBy(*month).agg(
        F.count(F.lit(1)).alias("mart_rows"), exact_sum("revenue_ngn").alias("mart_revenue")
    )
    joined = _null_safe_join(raw, mart, ["year", "month"], "left")
    counts = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("raw_rows", "staged_rows", "mart_rows")}
    sums = {f"{c}_revenue": F.coalesce(f"{c}_revenue", F.lit(0)).cast(TOTAL) for c in ("raw", "dropped", "staged", "mart")}
    return joined.withColumns(counts | sums).withColumn(
        "added_revenue", (F.col("mart_revenue") - F.col("staged_revenue")).cast(TOTAL)
    )
