"""Approximate aggregates stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerlake.operators import approx
from ledgerlake.sources.tables import SheetFolder


def test_distinct_distributors_within_five_percent(spark, sf_medium):
    tx = SheetFolder(spark, sf_medium).transactions()
    got = {(r["year"], r["month"]): r["distributors"] for r in approx.approx_distinct_distributors_per_month(tx).collect()}
    exact = {
        (r["y"], r["m"]): r["n"]
        for r in tx.groupBy(F.year("transaction_date").alias("y"), F.month("transaction_date").alias("m"))
        .agg(F.count_distinct("distributor_id").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_quantiles_within_two_percent(spark, sf_medium):
    sales = SheetFolder(spark, sf_medium).sales()
    got = {r["category"]: r for r in approx.approx_revenue_quantiles_by_category(sales).collect()}
    values = {}
    for r in sales.select("category", F.col("revenue_ngn").cast("double").alias("v")).where("v is not null").collect():
        values.setdefault(r["category"], []).append(r["v"])
    for category, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = vs[max(0, math.ceil(q * n) - 1)]
            assert abs(got[category][column] - exact) <= 0.02 * abs(exact) + 1e-9, (category, column)


def test_heavy_hitters_are_exactly_the_frequent_ids(spark, sf_medium):
    tx = SheetFolder(spark, sf_medium).transactions()
    got = {r["distributor_id"]: r["rows_estimate"] for r in approx.approx_heavy_hitter_distributors(tx).collect()}
    total = tx.count()
    counts = {r["distributor_id"]: r["count"] for r in tx.groupBy("distributor_id").count().collect()}
    for key, n in counts.items():
        if n >= 0.01 * total:
            assert abs(got[key] - n) <= 0.05 * n
        if n < 0.005 * total:
            assert key not in got
