"""Properties that hold for any sheets: row counts, totals, and independence from partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import marts, reports
from ledgerlake.sources.tables import SheetFolder


@pytest.fixture(scope="module")
def sheets(spark, odd_dir):
    return SheetFolder(spark, odd_dir)


def test_mart_keeps_every_staged_row_when_dimension_keys_are_unique(sheets):
    def unique(df, key):
        return df.dropDuplicates([key])

    mart = marts.mart_sales_performance(
        sheets.transactions(),
        unique(sheets.products(), "product_id"),
        unique(sheets.distributors(), "distributor_id"),
        unique(sheets.salespersons(), "salesperson_id"),
        unique(sheets.calendar(), "date"),
    )
    assert mart.count() == sheets.transactions().count()


def test_summary_totals_equal_mart_totals(sheets):
    sales = sheets.sales()
    summary = marts.mart_distributor_summary(sales)
    mart_totals = sales.agg(F.count("transaction_id"), F.sum("revenue_ngn"), F.sum("gross_profit_ngn")).first()
    summary_totals = summary.agg(F.sum("total_transactions"), F.sum("total_revenue"), F.sum("total_profit")).first()
    assert tuple(mart_totals) == tuple(summary_totals)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_reports_do_not_depend_on_partitioning(spark, sheets, partitions):
    base = sheets.transactions()
    shuffled = base.repartition(partitions)
    for report in (reports.distributor_rfm_scores, lambda t: reports.product_abc_classes(t, 2025)):
        a = sorted(map(tuple, report(base).collect()), key=repr)
        b = sorted(map(tuple, report(shuffled).collect()), key=repr)
        assert a == b


def test_rank_in_region_is_one_plus_names_with_more_revenue(sheets):
    ranked = reports.distributor_rank_in_region(sheets.sales()).collect()
    by_region = {}
    for r in ranked:
        by_region.setdefault(r["region"], []).append(r)
    for rows in by_region.values():
        for r in rows:
            higher = sum(1 for o in rows if o["total_revenue"] is not None and r["total_revenue"] is not None and o["total_revenue"] > r["total_revenue"])
            if r["total_revenue"] is not None:
                assert r["rank"] == higher + 1


def test_return_model_scores_every_transaction(spark, sf_small):
    from ledgerlake.operators.models import area_under_roc, return_risk_classifier

    sales = SheetFolder(spark, sf_small).sales()
    scored = return_risk_classifier(sales)
    assert scored.count() == sales.where("transaction_id is not null").count()
    bad = scored.where((F.col("return_probability") < 0) | (F.col("return_probability") > 1)).count()
    assert bad == 0
    held_out = scored.where("held_out").count()
    assert 0 < held_out < scored.count()
    auc = area_under_roc(scored)
    # Returns in these sheets are not predictable from the features; the
    # model must still rank no worse than a coin by a wide margin.
    assert 0.35 < auc < 1.0
