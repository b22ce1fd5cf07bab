"""A small hand-built workbook whose answers were worked out by hand from the model definitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import marts, quality, reports, staging
from ledgerlake.schemas import DATE_TABLE, DISTRIBUTORS, MONTHLY_TARGETS, PRODUCTS, SALESPERSONS, TRANSACTIONS


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _tx(tid, day, product, distributor, salesperson, revenue, profit, status):
    """A made-up transaction row of the hand-built workbook."""
    row = dict.fromkeys(TRANSACTIONS.fieldNames())
    row.update(
        transaction_id=tid,
        transaction_date=_ts(day),
        product_id=product,
        distributor_id=distributor,
        salesperson_id=salesperson,
        revenue_ngn=revenue,
        gross_profit_ngn=profit,
        transaction_status=status,
    )
    return tuple(row[c] for c in TRANSACTIONS.fieldNames())


@pytest.fixture(scope="module")
def golden(spark):
    products = spark.createDataFrame(
        [("P1", " Cola ", "Drinks", None, None, None, None), ("P2", "Soap", " Home", None, None, None, None),
         ("P3", "Cola", "Drinks", None, None, None, None)],
        PRODUCTS,
    )
    distributors = spark.createDataFrame(
        [("D1", "Alpha", "North", None, None, None, None), ("D2", " Beta ", "South", None, None, None, None),
         ("D3", "Gamma", "South", None, None, None, None)],
        DISTRIBUTORS,
    )
    salespersons = spark.createDataFrame(
        [("S1", "Ada", "East", None, None, None), ("S2", "Bayo", "West", None, None, None),
         ("S3", "Chi", "West", None, None, None), ("S4", "Dayo", "East", None, None, None)],
        SALESPERSONS,
    )
    transactions = spark.createDataFrame(
        [
            _tx("X1", "2024-12-15", "P1", "D1", "S1", 50.0, 10.0, "Completed"),
            _tx("X2", "2025-06-10", "P1", "D1", "S1", 10.0, 2.0, "Completed"),
            _tx("X3", "2025-07-05", "P1", "D1", "S1", 160.0, 32.0, "Completed"),
            _tx("X4", "2025-08-05 14:30:00", "P3", "D1", "S2", 183.0, 40.0, " Returned "),
            _tx("X5", "2025-07-20", "P2", "D2", "S2", 200.0, 50.0, "Returned"),
            _tx("X6", "2025-09-01", "P2", "D2", "S2", 220.0, 55.0, "returned"),
            _tx("X7", "2025-09-02", "P2", None, "S1", None, None, "Completed"),
            _tx("X8", "2025-09-03", "P9", "D9", "S9", 30.0, 5.0, None),
            _tx("X9", "2026-01-02", "P1", "D1", "S1", 20.0, 4.0, "Completed"),
            _tx(None, "2025-08-01", "P1", "D1", "S1", 999.0, 99.0, "Completed"),
        ],
        TRANSACTIONS,
    )
    targets = spark.createDataFrame(
        [("R1", "S1", None, None, None, 160.0, 23.0), ("R2", "S1", None, None, None, 0.0, 50.0),
         ("R3", "S2", None, None, None, 300.0, 100.0), ("R4", "S2", None, None, None, 100.0, 50.0),
         ("R5", "S2", None, None, None, 100.0, None), ("R6", "S3", None, None, None, None, 10.0),
         ("R7", "S9", None, None, None, 100.0, 100.0)],
        MONTHLY_TARGETS,
    )
    days = []
    day = dt.date(2024, 1, 1)
    while day <= dt.date(2025, 12, 31):
        days.append((dt.datetime.combine(day, dt.time()), day.year, (day.month - 1) // 3 + 1, day.month,
                     day.strftime("%B"), day.isocalendar()[1], day.strftime("%A"), day.weekday() >= 5, False))
        day += dt.timedelta(days=1)
    calendar = spark.createDataFrame(days, DATE_TABLE)
    staged = {
        "transactions": staging.stg_transactions(transactions),
        "products": staging.stg_products(products),
        "distributors": staging.stg_distributors(distributors),
        "salespersons": staging.stg_salespersons(salespersons),
        "targets": staging.stg_targets(targets),
        "calendar": staging.stg_date(calendar),
    }
    staged["sales"] = marts.mart_sales_performance(
        staged["transactions"], staged["products"], staged["distributors"], staged["salespersons"], staged["calendar"]
    )
    return staged


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_staging_and_mart_counts(golden):
    assert golden["transactions"].count() == 9
    assert golden["distributors"].count() == 4
    sales = golden["sales"]
    assert sales.count() == 9
    x8 = sales.where("transaction_id = 'X8'").first()
    assert x8["salesperson_id"] is None and x8["distributor_name"] is None
    assert sales.where("transaction_id = 'X9'").first()["year"] is None
    assert sales.where("transaction_id = 'X7'").first()["distributor_name"] == "Unknown Distributor"


def test_achievement_percentages(golden):
    got = dict(rows(golden["targets"].select("record_id", "achievement_pct")))
    assert got == {
        "R1": Decimal("14.38"), "R2": Decimal("0.00"), "R3": Decimal("33.33"), "R4": Decimal("50.00"),
        "R5": None, "R6": None, "R7": Decimal("100.00"),
    }


def test_distributor_summary(golden):
    got = {(r[0], r[1]): (r[2], r[3], r[4], round(r[5], 6)) for r in rows(marts.mart_distributor_summary(golden["sales"]))}
    assert got == {
        ("Alpha", "North"): (5, Decimal("423.00"), Decimal("88.00"), 84.6),
        ("Beta", "South"): (2, Decimal("420.00"), Decimal("105.00"), 210.0),
        ("Unknown Distributor", "Unknown"): (1, Decimal("0.00"), Decimal("0.00"), 0.0),
        (None, None): (1, Decimal("30.00"), Decimal("5.00"), 30.0),
    }


def test_top_products(golden):
    assert rows(reports.top_products_by_year(golden["sales"])) == [
        ("Soap", Decimal("420.00")), ("Cola", Decimal("353.00")), (None, Decimal("30.00"))
    ]


def test_top_region_growth(golden):
    assert rows(reports.top_region_growth(golden["sales"])) == [
        ("North", 8, Decimal("183.00"), Decimal("160.00"), Decimal("14.38"))
    ]


def test_target_achievement(golden):
    assert rows(reports.salesperson_target_achievement(golden["targets"], golden["salespersons"])) == [
        ("Chi", None), ("Bayo", Decimal("41.67")), ("Ada", Decimal("7.19"))
    ]


def test_top_return_rate(golden):
    assert rows(reports.top_distributor_return_rate(golden["sales"])) == [("Beta", 2, 1, Decimal("50.00"))]


def test_rolling_category_revenue(golden):
    assert rows(reports.rolling_category_revenue(golden["sales"])) == [
        (2024, 12, "Drinks", Decimal("50.00"), Decimal("50.00")),
        (2025, 6, "Drinks", Decimal("10.00"), Decimal("30.00")),
        (2025, 7, "Drinks", Decimal("160.00"), Decimal("73.33")),
        (2025, 8, "Drinks", Decimal("183.00"), Decimal("117.67")),
        (None, None, "Drinks", Decimal("20.00"), Decimal("121.00")),
        (2025, 7, "Home", Decimal("200.00"), Decimal("200.00")),
        (2025, 9, "Home", Decimal("220.00"), Decimal("210.00")),
        (2025, 9, None, Decimal("30.00"), Decimal("30.00")),
    ]


def test_check_suite_reports_the_orphan_distributor(golden):
    suite = {(r["column_name"], r["check_name"]): r["failures"] for r in quality.check_suite(
        golden["transactions"], golden["products"], golden["distributors"]).collect()}
    assert suite[("distributor_id", "relationships")] == 1
    assert sum(suite.values()) == 1


def test_zero_previous_month_is_skipped(golden):
    sales = golden["sales"].withColumn(
        "revenue_ngn",
        F.when(F.col("transaction_id") == "X3", F.lit(Decimal("0.00")))
        .otherwise(F.col("revenue_ngn"))
        .cast("decimal(18,2)"),
    )
    assert rows(reports.top_region_growth(sales)) == [
        ("South", 9, Decimal("220.00"), Decimal("200.00"), Decimal("10.00"))
    ]


def test_repeated_product_multiplies_its_sales(golden, spark):
    extra = spark.createDataFrame([("P2", "Soap", "Home", None, None, None, None)], PRODUCTS)
    products = golden["products"].unionByName(staging.stg_products(extra))
    assert rows(quality.check_product_id_unique(products)) == [("P2", 2)]
    sales = marts.mart_sales_performance(
        golden["transactions"], products, golden["distributors"], golden["salespersons"], golden["calendar"]
    )
    assert sales.count() == 12


def test_null_product_ids_fail_not_null_only(golden, spark):
    extra = spark.createDataFrame(
        [(None, "Tea", "Drinks", None, None, None, None), (None, "Tea", "Drinks", None, None, None, None)], PRODUCTS
    )
    products = golden["products"].unionByName(staging.stg_products(extra))
    assert quality.check_product_id_not_null(products).count() == 2
    assert quality.check_product_id_unique(products).count() == 0


def test_double_append_doubles_totals_but_not_means(golden):
    sales = golden["sales"]
    doubled = sales.unionByName(sales)
    once = {(r[0], r[1]): r for r in marts.mart_distributor_summary(sales).collect()}
    twice = {(r[0], r[1]): r for r in marts.mart_distributor_summary(doubled).collect()}
    assert once.keys() == twice.keys()
    for key, r in once.items():
        assert twice[key]["total_transactions"] == 2 * r["total_transactions"]
        assert twice[key]["total_revenue"] == 2 * r["total_revenue"]
        assert abs(twice[key]["average_revenue"] - r["average_revenue"]) < 1e-9
    assert rows(reports.top_distributor_return_rate(doubled)) == [("Beta", 4, 2, Decimal("50.00"))]
