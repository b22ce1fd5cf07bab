"""Reports and models run over a folder of landed sheets or over a warehouse.

Each function takes ``(spark, folder)``, where ``folder`` is a folder of
landed sheets or a table source such as ``WarehouseTables`` (the stored raw
tables and the stored, year-partitioned sales mart).  It stages the tables
it needs and returns the report as a lazy DataFrame.  Parameters keep the
defaults of the original business questions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import approx, baskets, corrections, deliveries, marts, models, quality, recommendations, reports, staging, trends
from ledgerlake.schemas import WORKBOOK_TABLES
from ledgerlake.sources.tables import SheetFolder


def _f(spark: SparkSession, folder: str | SheetFolder) -> SheetFolder:
    """The tables behind a report: a folder of sheets, or a prepared source such as ``WarehouseTables``."""
    return folder if isinstance(folder, SheetFolder) else SheetFolder(spark, folder)


# staging models
def stg_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Staged fact: rows with an id, the day of the sale, filled distributor and amounts."""
    return staging.stg_transactions(_f(spark, folder).raw("transactions"))


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Staged catalogue: trimmed name and category, prices as exact decimals."""
    return staging.stg_products(_f(spark, folder).raw("products"))


def stg_distributors(spark: SparkSession, folder: str) -> DataFrame:
    """Staged distributors plus the unknown member, added even if the id already exists."""
    return staging.stg_distributors(_f(spark, folder).raw("distributors"))


def stg_salespersons(spark: SparkSession, folder: str) -> DataFrame:
    """Staged roster: trimmed name, region and team; hire day; target as a decimal."""
    return staging.stg_salespersons(_f(spark, folder).raw("salespersons"))


def stg_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Staged monthly targets with the achievement percentage of each record."""
    return staging.stg_targets(_f(spark, folder).raw("monthly_targets"))


def stg_date(spark: SparkSession, folder: str) -> DataFrame:
    """Staged calendar: the day, attributes as supplied, trimmed month and day names."""
    return staging.stg_date(_f(spark, folder).raw("date_table"))


# marts
def mart_sales_performance(spark: SparkSession, folder: str) -> DataFrame:
    """The wide sales mart computed over the staged sheets."""
    return _f(spark, folder).sales()


def mart_distributor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, revenue, profit and mean revenue per distributor name and region."""
    return marts.mart_distributor_summary(_f(spark, folder).sales())


# business questions
def top_products_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` product names with the most revenue in ``year``, returned sales included."""
    return reports.top_products_by_year(_f(spark, folder).sales())


def top_region_growth(spark: SparkSession, folder: str) -> DataFrame:
    """The region and month with the highest month-over-month growth inside one quarter."""
    return reports.top_region_growth(_f(spark, folder).sales())


def salesperson_target_achievement(spark: SparkSession, folder: str) -> DataFrame:
    """Mean achievement per salesperson name over all target months, highest first."""
    f = _f(spark, folder)
    return reports.salesperson_target_achievement(f.targets(), f.salespersons())


def top_distributor_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` distributor names with the highest rounded return rate; ties by name."""
    return reports.top_distributor_return_rate(_f(spark, folder).sales())


def distributor_return_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of returned transactions for every distributor name (case-sensitive status match)."""
    return reports.distributor_return_rates(_f(spark, folder).sales())


def rolling_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per category with the mean of that month and up to ``n - 1`` earlier months with sales."""
    return reports.rolling_category_revenue(_f(spark, folder).sales())


def monthly_revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, revenue and gross profit per calendar month and distributor region."""
    return reports.monthly_revenue_by_region(_f(spark, folder).sales())


def region_month_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Growth of each region's monthly revenue over the true preceding calendar month."""
    return reports.region_month_growth(_f(spark, folder).sales())


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions, revenue and share of the month's revenue per payment method text."""
    return reports.payment_method_mix(_f(spark, folder).sales())


def delivery_backlog_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Open deliveries per region and delivery status: not 'Delivered' (NULL is open), not cancelled."""
    return reports.delivery_backlog_by_region(_f(spark, folder).sales())


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` best-selling product names by revenue within each category and year."""
    return reports.top_products_per_category(_f(spark, folder).sales())


def category_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category in two years and the growth from the base year."""
    return reports.category_year_over_year(_f(spark, folder).sales())


def category_gross_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, cost, gross profit and margin per category and year, amounts as recorded."""
    return reports.category_gross_margin(_f(spark, folder).sales())


def salesperson_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank salespersons by monthly revenue within their team; ties share a rank."""
    return reports.salesperson_leaderboard(_f(spark, folder).sales())


def distributor_rank_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Rank distributor names by revenue within each region, with each name's share of the region."""
    return reports.distributor_rank_in_region(_f(spark, folder).sales())


def weekday_weekend_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per calendar day on weekdays and weekends, per year; days without sales count."""
    f = _f(spark, folder)
    return reports.weekday_weekend_revenue(f.transactions(), f.calendar())


def month_end_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each calendar month's revenue booked on the month-end day."""
    f = _f(spark, folder)
    return reports.month_end_revenue_share(f.transactions(), f.calendar())


def discount_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, revenue, discount given and gross profit per discount percentage (0 = none)."""
    return reports.discount_band_summary(_f(spark, folder).transactions())


def outlet_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Selling distributors, transactions, revenue and mean line revenue per outlet type and region."""
    f = _f(spark, folder)
    return reports.outlet_type_summary(f.transactions(), f.distributors())


def onboarding_cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per onboarding-year cohort of distributors and sales year."""
    f = _f(spark, folder)
    return reports.onboarding_cohort_revenue(f.transactions(), f.distributors())


def inactive_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of product ids whose every catalogue row is marked inactive."""
    f = _f(spark, folder)
    return reports.inactive_product_sales(f.transactions(), f.products())


def dormant_distributors(spark: SparkSession, folder: str) -> DataFrame:
    """Active distributors whose last sale up to ``as_of`` lies more than ``days`` days back."""
    f = _f(spark, folder)
    return reports.dormant_distributors(f.transactions(), f.distributors())


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class A, B or C for each product by the share of the year's revenue ranked above it."""
    return reports.product_abc_classes(_f(spark, folder).transactions())


def distributor_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per distributor id (5 is best)."""
    return reports.distributor_rfm_scores(_f(spark, folder).transactions())


def salesperson_monthly_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and transactions per salesperson id and calendar month of the sale date."""
    return reports.salesperson_monthly_actuals(_f(spark, folder).transactions())


def target_actual_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each target record's reported actual beside the revenue its transactions show."""
    f = _f(spark, folder)
    return reports.target_actual_reconciliation(f.targets(), f.transactions())


# data tests and data-quality reports
def check_transaction_id_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Data test: staged transactions without a transaction id."""
    return quality.check_transaction_id_not_null(_f(spark, folder).transactions())


def check_distributor_id_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Data test: staged transactions without a distributor id."""
    return quality.check_distributor_id_not_null(_f(spark, folder).transactions())


def check_distributor_relationship(spark: SparkSession, folder: str) -> DataFrame:
    """Data test: staged transactions whose distributor id matches no staged distributor."""
    f = _f(spark, folder)
    return quality.check_distributor_relationship(f.transactions(), f.distributors())


def check_product_id_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Data test: product ids carried by more than one staged product row."""
    return quality.check_product_id_unique(_f(spark, folder).products())


def check_product_id_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Data test: staged products without a product id."""
    return quality.check_product_id_not_null(_f(spark, folder).products())


def check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The five declared tests with their failure counts and pass flags, in one job."""
    f = _f(spark, folder)
    return quality.check_suite(f.transactions(), f.products(), f.distributors())


def amount_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """One row per staged transaction and broken amount rule, in a single pass over the fact."""
    return quality.amount_consistency_check(_f(spark, folder).transactions())


def duplicate_transaction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids on two or more raw rows, telling exact copies from conflicting versions."""
    return quality.duplicate_transaction_report(_f(spark, folder).raw("transactions"))


def distributor_conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Distributor ids listed more than once, with their versions and trimmed regions."""
    return quality.distributor_conflicting_duplicates(_f(spark, folder).raw("distributors"))


def orphan_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct ids and revenue of staged transactions whose key matches no dimension row."""
    f = _f(spark, folder)
    return quality.orphan_key_report(f.transactions(), f.products(), f.distributors(), f.salespersons())


def status_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw text of a status column with its trimmed and folded forms and row count."""
    return quality.status_value_profile(_f(spark, folder).raw("transactions"), "transaction_status")


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and NULLs of every column of every table; one aggregation pass per table."""
    f = _f(spark, folder)
    return quality.null_profile({name: f.raw(name) for name in (*WORKBOOK_TABLES, "transaction_updates")})


def calendar_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Sale days missing from the calendar, with their staged rows and revenue."""
    f = _f(spark, folder)
    return quality.calendar_coverage_gaps(f.transactions(), f.calendar())


def namesake_products(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed product names carried by two or more distinct product ids."""
    return quality.namesake_products(_f(spark, folder).products())


# approximate aggregates and models
def approx_distinct_distributors_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct distributor ids per calendar month of the sale date."""
    return approx.approx_distinct_distributors_per_month(_f(spark, folder).transactions())


def approx_revenue_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of line revenue per category."""
    return approx.approx_revenue_quantiles_by_category(_f(spark, folder).sales())


def approx_heavy_hitter_distributors(spark: SparkSession, folder: str) -> DataFrame:
    """Distributor ids holding at least ``share`` of all transaction rows, with their row counts."""
    return approx.approx_heavy_hitter_distributors(_f(spark, folder).transactions())


def distributor_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """k-means segment of each selling distributor on scaled revenue, frequency, basket and returns."""
    f = _f(spark, folder)
    return models.distributor_kmeans_segments(f.transactions(), f.distributors())


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue forecast for the next ``horizon`` months per category and region."""
    return models.monthly_revenue_forecast(_f(spark, folder).sales())


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity forecast for the next ``horizon`` months per product name and region."""
    return models.product_demand_forecast(_f(spark, folder).sales())


def return_risk_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on four fifths of the transactions; score the held-out fifth with a return probability."""
    return models.return_risk_classifier(_f(spark, folder).sales())


def category_return_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Returned lines and revenue per category and calendar month, with the returned share of revenue."""
    return reports.category_return_trend(_f(spark, folder).sales())


def product_price_realisation(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue realised against the catalogue price per product and calendar month of the sale."""
    f = _f(spark, folder)
    return reports.product_price_realisation(f.transactions(), f.products())


def distributor_monthly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Selling distributors per calendar month and how many of the previous month's sellers sold again."""
    return reports.distributor_monthly_retention(_f(spark, folder).transactions())


def region_quarter_target_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Targets, reported actuals and transaction revenue per target region and calendar quarter."""
    f = _f(spark, folder)
    return reports.region_quarter_target_attainment(f.targets(), f.transactions())


def distributor_churn_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Selling distributors per region and month, and those that sold for the last time then."""
    f = _f(spark, folder)
    return reports.distributor_churn_by_region(f.transactions(), f.distributors())


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions delivered long after their own date, per load and month of the sale."""
    return reports.late_arrival_report(_f(spark, folder).raw("transaction_deliveries"))


def layer_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and revenue per month in the raw sheet, the staged table and the sales mart."""
    f = _f(spark, folder)
    return reports.layer_revenue_reconciliation(f.raw("transactions"), f.sales())


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that distributors buy on one day, with how much more often than by chance."""
    return baskets.product_affinity(_f(spark, folder).transactions())


def orphan_key_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Mistyped product, distributor and salesperson ids of the fact, and the ids that they mean."""
    f = _f(spark, folder)
    dimensions = {"product_id": f.products(), "distributor_id": f.distributors(), "salesperson_id": f.salespersons()}
    return corrections.orphan_key_repair(f.transactions(), dimensions)


def miskeyed_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Revenues keyed ten times too large or small or with the wrong sign, and the likely right amount."""
    f = _f(spark, folder)
    return corrections.miskeyed_amounts(f.transactions(), f.products())


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's month-over-month revenue change, split into price, volume, mix and product range."""
    return trends.revenue_change_drivers(_f(spark, folder).sales())


def revenue_as_reported(spark: SparkSession, folder: str) -> DataFrame:
    """Each sales month's revenue as it was known at every month end from January 2024 to February 2026."""
    feed = _f(spark, folder).raw("transaction_deliveries")
    return deliveries.revenue_as_reported(feed, dt.date(2024, 1, 1), dt.date(2026, 2, 1))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Five products for each distributor that it had not bought by October 2025 and is likely to buy next."""
    f = _f(spark, folder)
    return recommendations.product_recommendations(f.transactions(), f.products(), f.distributors(), dt.date(2025, 10, 1))
