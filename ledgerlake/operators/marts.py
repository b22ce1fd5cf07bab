"""The two marts: the wide sales mart and the distributor summary.

``mart_sales_performance`` widens every staged transaction with calendar,
product, distributor and salesperson attributes by left joins, so nothing is
filtered and repeated dimension ids multiply a sale.  Spark broadcasts the
dimensions that are small when the join runs; rows without a key are spread
over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import exact_sum
from ledgerlake.operators.joins import join_dimension

MART_SALES_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "year",
    "quarter",
    "month",
    "month_name",
    "product_name",
    "category",
    "distributor_name",
    "region",
    "salesperson_name",
    "salesperson_id",
    "team",
    "quantity",
    "unit_price_ngn",
    "discount_amount_ngn",
    "revenue_ngn",
    "cogs_ngn",
    "gross_profit_ngn",
    "payment_method",
    "delivery_status",
    "transaction_status",
)


def mart_sales_performance(
    transactions: DataFrame,
    products: DataFrame,
    distributors: DataFrame,
    salespersons: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Each staged transaction with its calendar, product, distributor and salesperson attributes.

    Inputs are staged models.  Keys match exactly and NULL never matches; the
    region is the distributor's, ``salesperson_id`` comes from the roster row
    (NULL for an unmatched id), and the unit price is the transaction's.
    """
    fact = transactions
    product_dim = products.select(
        F.col("product_id").alias("p_product_id"), "product_name", "category"
    )
    distributor_dim = distributors.select(
        F.col("distributor_id").alias("d_distributor_id"), "distributor_name", "region"
    )
    salesperson_dim = salespersons.select(
        F.col("salesperson_id").alias("s_salesperson_id"), "salesperson_name", "team"
    )
    calendar_dim = calendar.select(
        F.col("date").alias("c_date"), "year", "quarter", "month", "month_name"
    )
    joined = join_dimension(fact, calendar_dim, "transaction_date", "c_date", spread_by="transaction_id")
    joined = join_dimension(joined, product_dim, "product_id", "p_product_id", spread_by="transaction_id")
    joined = join_dimension(joined, distributor_dim, "distributor_id", "d_distributor_id", spread_by="transaction_id")
    joined = join_dimension(joined, salesperson_dim, "salesperson_id", "s_salesperson_id", spread_by="transaction_id")
    return joined.select(
        "transaction_id",
        "transaction_date",
        "year",
        "quarter",
        "month",
        "month_name",
        "product_name",
        "category",
        "distributor_name",
        "region",
        "salesperson_name",
        F.col("s_salesperson_id").alias("salesperson_id"),
        "team",
        "quantity",
        "unit_price_ngn",
        "discount_amount_ngn",
        "revenue_ngn",
        "cogs_ngn",
        "gross_profit_ngn",
        "payment_method",
        "delivery_status",
        "transaction_status",
    )


def mart_distributor_summary(sales: DataFrame) -> DataFrame:
    """Transactions, revenue, profit and mean revenue per distributor name and region.

    Namesakes merge and NULL name or region forms its own group.  The mean is
    unrounded and includes zero-filled revenue.
    """
    return sales.groupBy("distributor_name", "region").agg(
        F.count("transaction_id").alias("total_transactions"),
        exact_sum("revenue_ngn").alias("total_revenue"),
        exact_sum("gross_profit_ngn").alias("total_profit"),
        F.try_divide(F.sum("revenue_ngn").cast("double"), F.count("revenue_ngn")).alias("average_revenue"),
    )
