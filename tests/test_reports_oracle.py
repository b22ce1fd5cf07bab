"""Every report with expected-result SQL matches DuckDB over the same sheets."""

from __future__ import annotations

import pytest

from ledgerlake.operators import sql as report_sql
from ledgerlake.plans import folder_reports, warehouse_jobs

from tests.compare import assert_same_rows

ORDERED = {"top_products_by_year", "top_region_growth", "salesperson_target_achievement", "top_distributor_return_rate", "rolling_category_revenue"}


@pytest.mark.parametrize("name", report_sql.available())
def test_report_matches_expected_sql(spark, sf_medium, name):
    job = getattr(folder_reports, name, None) or getattr(warehouse_jobs, name)
    assert_same_rows(job(spark, sf_medium), sf_medium, report_sql.report_sql(name), ordered=name in ORDERED)


@pytest.mark.parametrize("name", report_sql.available())
def test_report_on_odd_rows(spark, odd_dir, name):
    job = getattr(folder_reports, name, None) or getattr(warehouse_jobs, name)
    assert_same_rows(job(spark, odd_dir), odd_dir, report_sql.report_sql(name), ordered=name in ORDERED)
