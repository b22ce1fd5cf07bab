"""Staging models: clean each raw sheet into a typed, trimmed table.

Staging never removes duplicates or inactive rows; it only renames, casts,
trims and fills.  A model is a list of Spark SQL expressions.  It can be
applied to a DataFrame, so Catalyst inlines the cleaning into the plan of
whoever reads it, or be written out as the text of a view, which Spark
evaluates anew on each read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.columns import money

# Id and attributes of the member that absorbs transactions without a distributor.
UNKNOWN_DISTRIBUTOR_ID = "UNKNOWN"
UNKNOWN_DISTRIBUTOR_NAME = "Unknown Distributor"
UNKNOWN_REGION = "Unknown"


@dataclass(frozen=True)
class StagingModel:
    """``columns`` of the rows of ``table`` that meet ``where``, and one ``added`` row."""

    table: str
    columns: tuple[str, ...]
    where: str = "true"
    added: tuple[str, ...] = ()

    def __call__(self, raw: DataFrame) -> DataFrame:
        staged = raw.where(self.where).selectExpr(*self.columns)
        return staged.unionByName(raw.sparkSession.range(1).selectExpr(*self.added)) if self.added else staged

    def sql(self, source: str) -> str:
        """The model as a query over ``source``, a table or a query in brackets."""
        text = f"SELECT {', '.join(self.columns)} FROM {source} WHERE {self.where}"
        return f"{text} UNION ALL SELECT {', '.join(self.added)}" if self.added else text


def _same(*names: str) -> list[str]:
    return list(names)


def _renamed(**names: str) -> list[str]:
    return [f"{old} AS {new}" for new, old in names.items()]


def _trimmed(*names: str) -> list[str]:
    """Without leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return [f"trim({name}) AS {name}" for name in names]


def _day(name: str, new: str | None = None) -> list[str]:
    return [f"CAST({name} AS DATE) AS {new or name}"]


def _amount(name: str) -> str:
    return f"try_cast({name} AS DECIMAL(18, 2))"


def _amounts(*names: str) -> list[str]:
    return [f"{_amount(name)} AS {name}" for name in names]


def _filled_amounts(*names: str) -> list[str]:
    return [f"CAST(coalesce({_amount(name)}, 0) AS DECIMAL(18, 2)) AS {name}" for name in names]


def zero_filled_money(c: str) -> Column:
    """An amount as an exact decimal; an empty cell, NaN included, is 0."""
    return F.coalesce(money(c), F.lit(0).cast("decimal(18,2)"))


def _percent(part: str, whole: str) -> str:
    """``part`` in percent of ``whole``: 0 if that is 0, else the exact quotient at two places, halves away from zero."""
    hundredths = f"(20000 * abs({part}) + abs({whole})) div (2 * abs({whole}))"
    sign = f"CASE WHEN ({part} < 0) = ({whole} < 0) THEN 1 ELSE -1 END"
    return f"CAST(CASE WHEN {whole} = 0 THEN 0 ELSE {sign} * ({hundredths}) * 0.01BD END AS DECIMAL(18, 2))"


# Rows with an id.  A missing distributor becomes the unknown member, and missing discounts, revenue,
# cost and profit become 0, while quantity and unit price stay NULL.
stg_transactions = StagingModel(
    "transactions",
    (
        *_same("transaction_id"),
        *_day("transaction_date"),
        *_same("product_id"),
        f"coalesce(distributor_id, '{UNKNOWN_DISTRIBUTOR_ID}') AS distributor_id",
        *_same("salesperson_id", "quantity"),
        *_amounts("unit_price_ngn"),
        *_filled_amounts("discount_pct", "discount_amount_ngn", "revenue_ngn", "cogs_ngn", "gross_profit_ngn"),
        *_trimmed("payment_method", "delivery_status", "transaction_status"),
        *_same("notes"),
    ),
    where="transaction_id IS NOT NULL",
)

stg_products = StagingModel(
    "products",
    (
        *_same("product_id"),
        *_trimmed("product_name", "category"),
        *_amounts("unit_price_ngn", "unit_cost_ngn"),
        *_same("pack_size", "is_active"),
    ),
)

# The unknown member is added even if the sheet has its id.
stg_distributors = StagingModel(
    "distributors",
    (
        *_same("distributor_id"),
        *_trimmed("distributor_name", "region", "city", "outlet_type"),
        *_day("onboarding_date"),
        *_same("is_active"),
    ),
    added=(
        f"'{UNKNOWN_DISTRIBUTOR_ID}' AS distributor_id",
        f"'{UNKNOWN_DISTRIBUTOR_NAME}' AS distributor_name",
        f"'{UNKNOWN_REGION}' AS region",
        "CAST(NULL AS STRING) AS city",
        "CAST(NULL AS STRING) AS outlet_type",
        "CAST(NULL AS DATE) AS onboarding_date",
        "false AS is_active",
    ),
)

stg_salespersons = StagingModel(
    "salespersons",
    (
        *_same("salesperson_id"),
        *_trimmed("salesperson_name", "region", "team"),
        *_day("hire_date"),
        *_amounts("monthly_target_ngn"),
    ),
)

# Actuals are the sheet's own figures, not sums of transactions.
stg_targets = StagingModel(
    "monthly_targets",
    (
        *_same("record_id", "salesperson_id"),
        *_renamed(year="target_year", month="target_month"),
        *_trimmed("region"),
        *_amounts("target_revenue_ngn", "actual_revenue_ngn"),
        f"{_percent(_amount('actual_revenue_ngn'), _amount('target_revenue_ngn'))} AS achievement_pct",
    ),
)

stg_date = StagingModel(
    "date_table",
    (
        *_day("calendar_date", "date"),
        *_renamed(year="calendar_year", quarter="calendar_quarter", month="calendar_month"),
        *_trimmed("month_name"),
        *_renamed(week="iso_week"),
        *_trimmed("day_of_week"),
        *_same("is_weekend", "is_month_end"),
    ),
)

STAGING_MODELS = {
    "stg_transactions": stg_transactions,
    "stg_products": stg_products,
    "stg_distributors": stg_distributors,
    "stg_salespersons": stg_salespersons,
    "stg_targets": stg_targets,
    "stg_date": stg_date,
}
