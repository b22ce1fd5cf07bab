"""Restated months, monitored loads and recommended products, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from ledgerlake.operators import marts
from ledgerlake.operators.load_quality import load_alerts
from ledgerlake.operators.recommendations import product_recommendations
from ledgerlake.plans import load, pipeline, warehouse_jobs
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.sources.tables import read_sheet


def _rows(df):
    return Counter(map(repr, df.collect()))


def test_merged_corrections_reach_both_marts(spark, odd_dir, scratch):
    warehouse = Warehouse(spark, scratch)
    sheets = warehouse_jobs.sheets_from_folder(spark, odd_dir)
    for name, sheet in sheets.items():
        load.load_create(warehouse, name, sheet)
    pipeline.publish_sales_mart(warehouse, pipeline.publish_staging_views(warehouse))
    updates = read_sheet(spark, odd_dir, "transaction_updates")
    seen = []
    for _ in range(2):
        changes = pipeline.merge_updates_and_restate(warehouse, updates, lambda: pipeline.publish_staging_views(warehouse))
        seen.append(changes.where("revenue_before != revenue_after OR revenue_new != 0 OR revenue_corrected != 0").count())
        assert changes.where("revenue_after != revenue_before + revenue_new + revenue_corrected").isEmpty()
        full = pipeline.build_sales_mart(pipeline.publish_staging_views(warehouse)).select(*marts.MART_SALES_COLUMNS)
        expected = _rows(full)
        stored = warehouse.read(pipeline.MART, pipeline.SALES_MART).select(*marts.MART_SALES_COLUMNS)
        assert _rows(stored) == expected
        assert _rows(spark.table(pipeline.SALES_MART).select(*marts.MART_SALES_COLUMNS)) == expected
        summary = spark.table(pipeline.SUMMARY_MART).drop("average_revenue")
        assert _rows(summary) == _rows(marts.mart_distributor_summary(full).drop("average_revenue"))
    assert seen[0] > 0 and seen[1] == 0
    # The mart was added to, not written anew, and shrinks to one load when it is tidied up.
    assert len(warehouse.live_commits(pipeline.MART, pipeline.SALES_MART)) == 3
    warehouse.maintain()
    assert len(warehouse.live_commits(pipeline.MART, pipeline.SALES_MART)) == 1
    assert _rows(warehouse.read(pipeline.MART, pipeline.SALES_MART).select(*marts.MART_SALES_COLUMNS)) == expected


def test_unusual_loads_raise_an_alert(spark):
    values = [100, 101, 99, 100, 250, 100, 102, 100, 98, 100, 100, 101, 100, 108, 109, 500]
    rows = [(i, dt.date(2024, 1, 1), i, "rows", Decimal(v)) for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "load_id bigint, load_date date, turn int, metric string, value decimal(20,2)")
    found = load_alerts(table).orderBy("load_id").collect()
    assert [r["alert"] for r in found] == [None] * 12 + [False, False, True, True]
    assert (found[12]["usual"], found[12]["spread"]) == (Decimal(100), Decimal(1))
    assert load_alerts(table.limit(0)).isEmpty()


def test_recommendations_match_all_pairs(spark):
    random.seed(4)
    category = {f"p{i:02}": "ab"[i % 2] if i % 7 else None for i in range(30)}
    sales = {(f"d{random.randrange(12):02}", f"p{min(int(random.expovariate(0.1)), 29):02}") for _ in range(150)}
    sales |= {("d99", p) for p in category if p != "p05"} | {("UNKNOWN", "p01"), ("gone", "p01")}
    early, late = dt.date(2025, 9, 30), dt.date(2025, 10, 1)
    rows = [(d, p, early) for d, p in sales] * 2 + [("d00", "p29", late), ("new", "p01", late), ("bare", None, early)]
    # Products with p_ % 10 == 9 are out of the catalogue's active part.
    products = [(p, c, int(p[1:]) % 10 != 9) for p, c in category.items()] + [("p01", "b", None), (None, "a", True)]
    shops = [(d,) for d in sorted({r[0] for r in rows} - {"gone"}) + ["idle", "d00"]]
    found = product_recommendations(
        spark.createDataFrame(rows, "distributor_id string, product_id string, transaction_date date"),
        spark.createDataFrame(products, "product_id string, category string, is_active boolean"),
        spark.createDataFrame(shops, "distributor_id string"),
        late,
        trust=5,
    ).collect()

    known = {(d, p) for d, p in sales if d not in ("UNKNOWN", "gone")}
    active = {p: c or "" for p, c in category.items() if int(p[1:]) % 10 != 9}
    weight = {p: 1 + sum(q == p for _, q in known) for p in active}
    shelf = Counter()
    for p, c in active.items():
        shelf[c] += weight[p]
    for shop in {d for d, _ in known} | {"bare"}:
        own = {p for d, p in known if d == shop}

        def chance(p):
            of_category = sum(active.get(q) == active[p] for q in own)
            taste = (of_category + 5 * shelf[active[p]] / shelf.total()) / (len(own) + 5)
            return taste * weight[p] / shelf[active[p]]

        best = sorted((-round(chance(p), 12), p) for p in active if p not in own)[:5]
        mine = sorted((r for r in found if r["distributor_id"] == shop), key=lambda r: r["rank"])
        assert [(-round(r["score"], 12), r["product_id"]) for r in mine] == best, shop
    assert {r["distributor_id"] for r in found} == {d for d, _ in known} | {"bare"}
