"""Declared schemas of the workbook sheets and the raw tables they load into.

Column names are the sheet headers in snake case; every column is nullable.
Declaring the schema (instead of inferring it per workbook) keeps the raw
tables stable from one load to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("transaction_date", T.TimestampNTZType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("distributor_id", T.StringType()),
        T.StructField("salesperson_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("unit_price_ngn", T.DoubleType()),
        T.StructField("discount_pct", T.DoubleType()),
        T.StructField("discount_amount_ngn", T.DoubleType()),
        T.StructField("revenue_ngn", T.DoubleType()),
        T.StructField("cogs_ngn", T.DoubleType()),
        T.StructField("gross_profit_ngn", T.DoubleType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("transaction_status", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_price_ngn", T.DoubleType()),
        T.StructField("unit_cost_ngn", T.DoubleType()),
        T.StructField("pack_size", T.LongType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

DISTRIBUTORS = T.StructType(
    [
        T.StructField("distributor_id", T.StringType()),
        T.StructField("distributor_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("outlet_type", T.StringType()),
        T.StructField("onboarding_date", T.TimestampNTZType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

SALESPERSONS = T.StructType(
    [
        T.StructField("salesperson_id", T.StringType()),
        T.StructField("salesperson_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("hire_date", T.TimestampNTZType()),
        T.StructField("monthly_target_ngn", T.DoubleType()),
    ]
)

MONTHLY_TARGETS = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("salesperson_id", T.StringType()),
        T.StructField("target_year", T.LongType()),
        T.StructField("target_month", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("target_revenue_ngn", T.DoubleType()),
        T.StructField("actual_revenue_ngn", T.DoubleType()),
    ]
)

DATE_TABLE = T.StructType(
    [
        T.StructField("calendar_date", T.TimestampNTZType()),
        T.StructField("calendar_year", T.LongType()),
        T.StructField("calendar_quarter", T.LongType()),
        T.StructField("calendar_month", T.LongType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("iso_week", T.LongType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("is_month_end", T.BooleanType()),
    ]
)

# Raw table name -> declared schema.  A later transactions sheet
# (transaction_updates) has the same columns as the fact sheet.
# A log of all deliveries of the fact sheet: which load brought which row, and when.
TRANSACTION_DELIVERIES = T.StructType(
    [T.StructField("load_id", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType()), *TRANSACTIONS.fields]
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "transactions": TRANSACTIONS,
    "products": PRODUCTS,
    "distributors": DISTRIBUTORS,
    "salespersons": SALESPERSONS,
    "monthly_targets": MONTHLY_TARGETS,
    "date_table": DATE_TABLE,
    "transaction_updates": TRANSACTIONS,
    "transaction_deliveries": TRANSACTION_DELIVERIES,
}

# The six sheets of one workbook, in load order.  The fact table is the only
# one that receives appends after its first load.
WORKBOOK_TABLES = ("transactions", "products", "distributors", "salespersons", "monthly_targets", "date_table")
FACT_TABLE = "transactions"


def schema_for(table_name: str) -> T.StructType:
    """Declared schema of a raw table; raises KeyError for an unknown sheet."""
    return RAW_SCHEMAS[table_name]
