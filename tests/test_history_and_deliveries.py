"""Histories, replayed deliveries, mistyped keys and large baskets, on small rows made up here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import baskets, corrections, staging, trends
from ledgerlake.operators.history import sales_region_as_of
from ledgerlake.plans import backfill, load
from ledgerlake.plans.history import load_history
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import FACT_TABLE, TRANSACTIONS
from ledgerlake.sources.tables import read_sheet

COLUMNS = TRANSACTIONS.fieldNames()
D = dt.date


def _sale(**values):
    row = dict.fromkeys(COLUMNS) | values
    return tuple(row[c] for c in COLUMNS)


def _staged(spark, rows):
    return staging.stg_transactions(spark.createDataFrame(rows, TRANSACTIONS))


def test_history_opens_and_ends_versions(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    schema = "id string, region string, active boolean"
    first = [("a", "North", True), ("b", "South", True), ("c", None, None), (None, "x", True), ("a", "Zulu", True)]
    second = [("a", "North", True), ("c", "East", None), ("d", "West", False)]
    load_history(warehouse, "shops", spark.createDataFrame(first, schema), "id", D(2024, 1, 1))
    expected = {
        ("a", "North", True, D(2024, 1, 1), None, True),
        ("b", "South", True, D(2024, 1, 1), D(2025, 1, 1), False),
        ("c", None, None, D(2024, 1, 1), D(2025, 1, 1), False),
        ("c", "East", None, D(2025, 1, 1), None, True),
        ("d", "West", False, D(2025, 1, 1), None, True),
    }
    for _ in range(2):
        history = load_history(warehouse, "shops", spark.createDataFrame(second, schema), "id", D(2025, 1, 1))
        assert sorted(map(tuple, history.collect()), key=repr) == sorted(expected, key=repr)
    # A shop that comes back starts a new version; the gap stays.
    history = load_history(warehouse, "shops", spark.createDataFrame(first[1:2], schema), "id", D(2026, 1, 1))
    assert [r["valid_from"] for r in history.where("id = 'b'").orderBy("valid_from").collect()] == [D(2024, 1, 1), D(2026, 1, 1)]
    assert history.where("is_current").count() == 1


def test_sales_take_the_region_of_their_day(spark):
    history = spark.createDataFrame(
        [
            ("D1", "North", D(2024, 1, 1), D(2025, 1, 1), False),
            ("D1", "South", D(2025, 1, 1), None, True),
            ("D2", "East", D(2024, 1, 1), D(2025, 1, 1), False),
            ("D3", None, D(2024, 1, 1), None, True),
        ],
        "distributor_id string, region string, valid_from date, valid_to date, is_current boolean",
    )
    day = dt.datetime
    sales = _staged(spark, [
        _sale(transaction_id="1", distributor_id="D1", transaction_date=day(2023, 12, 31)),
        _sale(transaction_id="2", distributor_id="D1", transaction_date=day(2024, 12, 31)),
        _sale(transaction_id="3", distributor_id="D1", transaction_date=day(2025, 1, 1, 9)),
        _sale(transaction_id="4", distributor_id="D2", transaction_date=day(2025, 1, 1)),
        _sale(transaction_id="5", distributor_id="D3", transaction_date=day(2025, 1, 1)),
        _sale(transaction_id="6", distributor_id=None, transaction_date=None),
        _sale(transaction_id="7", distributor_id="D1", transaction_date=None),
        _sale(transaction_id="8", distributor_id="d1", transaction_date=day(2025, 1, 1)),
    ])
    found = {r["transaction_id"]: (r["region_then"], r["region_now"]) for r in sales_region_as_of(sales, history).collect()}
    assert found == {
        "1": (None, "South"), "2": ("North", "South"), "3": ("South", "South"), "4": (None, None),
        "5": (None, None), "6": ("Unknown", "Unknown"), "7": (None, "South"), "8": (None, None),
    }


@pytest.fixture(scope="module")
def small_feed(spark, sf_small):
    """Some ids of the feed, with all their deliveries, and all rows without an id."""
    feed = read_sheet(spark, sf_small, "transaction_deliveries")
    return feed.where((F.pmod(F.xxhash64("transaction_id"), F.lit(9)) == 0) | F.col("transaction_id").isNull()).where(
        "load_id % 9 = 0 OR load_id % 9 = 1"
    ).cache()


def test_backfill_equals_loads_one_by_one(spark, tmp_path, small_feed):
    at_once, in_turn = Warehouse(spark, str(tmp_path / "a")), Warehouse(spark, str(tmp_path / "b"))
    log = {r["load_id"]: r for r in backfill.load_deliveries(at_once, small_feed).collect()}
    order = small_feed.groupBy("load_id").agg(F.min("loaded_at").alias("at")).orderBy("at", "load_id").collect()
    in_turn.create("raw", FACT_TABLE, spark.createDataFrame([], TRANSACTIONS), key=load.KEY)
    stored = 0
    for row in order:
        sheet = small_feed.where(F.col("load_id") == row["load_id"]).select(*COLUMNS)
        before = in_turn.read("raw", FACT_TABLE).where("transaction_id IS NOT NULL")
        known = before.select(F.col("transaction_id").alias("k"), F.struct(*COLUMNS).alias("old"))
        changed = sheet.join(known, F.col("transaction_id") == F.col("k")).where(~F.struct(*COLUMNS).eqNullSafe(F.col("old")))
        n_changed = changed.select("k").distinct().count()
        added = load.load_incremental(in_turn, FACT_TABLE, sheet).count()
        stored += added
        entry = log[row["load_id"]]
        assert (entry["received"], entry["added"], entry["changed"], entry["stored_rows"]) == (sheet.count(), added, n_changed, stored)
        assert entry["load_date"] == row["at"].date()
    a, b = at_once.read("raw", FACT_TABLE), in_turn.read("raw", FACT_TABLE)
    assert len(log) == len(order) and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backfill_goes_on_after_a_stop_and_with_new_loads(spark, tmp_path, small_feed, monkeypatch):
    whole = backfill.load_deliveries(Warehouse(spark, str(tmp_path / "whole")), small_feed)
    root = str(tmp_path / "stopped")
    earlier = small_feed.where("loaded_at < '2025-06-01'")
    create = Warehouse.create

    def stop_before_log(self, layer, name, *args, **about):
        if name == backfill.LOG_TABLE:
            raise RuntimeError("stopped")
        return create(self, layer, name, *args, **about)

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "create", stop_before_log)
        with pytest.raises(RuntimeError, match="stopped"):
            backfill.load_deliveries(Warehouse(spark, root), earlier)
    backfill.load_deliveries(Warehouse(spark, root), earlier)
    for _ in range(2):
        log = backfill.load_deliveries(Warehouse(spark, root), small_feed)
        assert sorted(map(tuple, log.collect())) == sorted(map(tuple, whole.collect()))


def test_mistyped_ids_are_matched_unless_ambiguous(spark):
    sales = _staged(spark, [
        _sale(transaction_id="1", product_id=" p1\t", revenue_ngn=5.0),
        _sale(transaction_id="2", product_id=" p1\t", revenue_ngn=None),
        _sale(transaction_id="3", product_id=" P2", revenue_ngn=1.0),
        _sale(transaction_id="4", product_id="P1", revenue_ngn=1.0),
        _sale(transaction_id="5", product_id="P9", revenue_ngn=1.0),
        _sale(transaction_id="6", product_id=None, revenue_ngn=1.0),
    ])
    products = spark.createDataFrame([("P1",), ("P1",), ("P2",), ("p2",), (None,)], "product_id string")
    found = sorted(map(tuple, corrections.orphan_key_repair(sales, {"product_id": products}).collect()))
    assert found == [("product_id", " p1\t", "P1", 2, Decimal("5.00")), ("product_id", " P2", None, 1, Decimal("1.00"))]


def test_amounts_ten_times_off_are_found(spark):
    rows = [_sale(transaction_id=f"ok{i}", product_id="P1", quantity=2, revenue_ngn=200.0 + i % 3) for i in range(40)]
    rows += [
        _sale(transaction_id="big", product_id="P1", quantity=3, revenue_ngn=3000.0),
        _sale(transaction_id="small", product_id="P1", quantity=4, revenue_ngn=40.05),
        _sale(transaction_id="minus", product_id="P1", quantity=1, revenue_ngn=-100.0),
        _sale(transaction_id="odd", product_id="P1", quantity=1, revenue_ngn=350.0),  # suspect, but no factor explains it
        _sale(transaction_id="unknown", product_id="P2", quantity=1, revenue_ngn=1.0),
    ]
    products = spark.createDataFrame([("P1",), ("P1",)], "product_id string")
    found = {r["transaction_id"]: (r["factor"], r["likely_revenue"]) for r in corrections.miskeyed_amounts(_staged(spark, rows), products).collect()}
    assert found == {
        "big": (Decimal("10.0"), Decimal("300.00")),
        "small": (Decimal("0.1"), Decimal("400.50")),
        "minus": (Decimal("-1.0"), Decimal("100.00")),
    }


def test_one_very_large_basket_is_split_and_complete(spark):
    day = dt.datetime(2025, 1, 2)
    rows = [_sale(transaction_id=f"a{i}", product_id=f"P{i:03}", distributor_id="D1", transaction_date=day) for i in range(300)]
    rows += [_sale(transaction_id="b1", product_id="P001", distributor_id="D2", transaction_date=day)]
    rows += [_sale(transaction_id=f"b{i}", product_id=p, distributor_id="D2", transaction_date=day) for i, p in ((2, "P002"), (3, "P002"), (4, None))]
    rows += [_sale(transaction_id="c", product_id="P001", distributor_id=None, transaction_date=day)]
    found = {(r["product_a"], r["product_b"]): r for r in baskets.product_affinity(_staged(spark, rows), share=7).collect()}
    assert len(found) == 300 * 299 // 2
    both, one = found["P001", "P002"], found["P001", "P003"]
    assert (both["baskets_both"], both["baskets_a"], both["baskets_b"], both["lift"]) == (2, 2, 2, 1.0)
    assert (one["baskets_both"], one["baskets_a"], one["baskets_b"], one["lift"]) == (1, 2, 1, 1.0)


def test_levels_add_up_and_effects_explain_the_change(spark, sf_medium):
    from ledgerlake.sources.tables import SheetFolder

    sales = SheetFolder(spark, sf_medium).sales().cache()
    sums = trends.business_kpis(sales).groupBy("year", "month").pivot("level").agg(F.sum("revenue"))
    assert sums.where("`all` != region OR region != category OR category != region_category").count() == 0
    split = trends.revenue_change_drivers(sales)
    assert split.where("price_effect + volume_effect + mix_effect + range_effect != revenue_change").count() == 0
    assert split.count() > 50
    # Spark would go on using these rows for every later plan over the same sheets.
    sales.unpersist()

