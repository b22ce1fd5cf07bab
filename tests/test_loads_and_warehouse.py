"""Load policies and atomic commits on small tables built by the tests, odd rows included."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import staging
from ledgerlake.plans import load, pipeline
from ledgerlake.plans.warehouse import COMMIT, TableExistsError, Warehouse
from ledgerlake.schemas import TRANSACTIONS
from ledgerlake.sources.tables import read_sheet

COLUMNS = TRANSACTIONS.fieldNames()


def _row(tid, status="Completed", revenue=10.0, notes=None):
    """A made-up transaction row for these tests."""
    values = dict.fromkeys(COLUMNS)
    values.update(transaction_id=tid, transaction_date=dt.datetime(2025, 1, 2), revenue_ngn=revenue,
                  transaction_status=status, notes=notes)
    return tuple(values[c] for c in COLUMNS)


def test_incremental_load_adds_only_new_rows(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    stored = spark.createDataFrame([_row("T1"), _row(None, notes="a"), _row("T2")], TRANSACTIONS)
    load.load_create(warehouse, "transactions", stored)
    incoming = spark.createDataFrame(
        [
            _row("T1", status="Returned"),  # stored id: stored row wins
            _row(None, notes="a"),  # equals a stored NULL-id row
            _row(None, notes="b"),  # new NULL-id row, offered twice
            _row(None, notes="b"),
            _row("T3", revenue=30.0),  # new id with two versions: the least is kept
            _row("T3", revenue=20.0),
            _row("T4"),
            _row("T4"),
        ],
        TRANSACTIONS,
    )
    load.load_incremental(warehouse, "transactions", incoming)
    after = warehouse.read("raw", "transactions")
    assert after.count() == 6
    assert after.where("transaction_id = 'T3'").first()["revenue_ngn"] == 20.0
    assert after.where("transaction_id = 'T1'").first()["transaction_status"] == "Completed"
    load.load_incremental(warehouse, "transactions", incoming)
    assert Warehouse(spark, scratch).read("raw", "transactions").count() == 6


def test_upsert_replaces_by_id_and_is_idempotent(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    load.load_create(warehouse, "transactions", spark.createDataFrame([_row("T1"), _row("T1", revenue=5.0), _row(None)], TRANSACTIONS))
    updates = spark.createDataFrame([_row("T1", status="Returned"), _row("T2"), _row("T2", revenue=50.0)], TRANSACTIONS)
    first = {r["transaction_id"]: r for r in load.upsert(warehouse, "transactions", updates).collect()}
    assert set(first) == {"T1", "T2"}
    assert first["T1"]["transaction_status"] == "Returned"
    assert first["T2"]["revenue_ngn"] == 50.0
    second = load.upsert(warehouse, "transactions", updates)
    assert sorted(map(tuple, second.collect()), key=repr) == sorted(map(tuple, first.values()), key=repr)


def test_create_refuses_an_existing_table(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    sheet = spark.createDataFrame([_row("T1")], TRANSACTIONS)
    load.load_create(warehouse, "transactions", sheet)
    with pytest.raises(TableExistsError):
        load.load_create(Warehouse(spark, scratch), "transactions", sheet)
    assert warehouse.read("raw", "transactions").count() == 1


def test_uncommitted_files_are_ignored(spark, scratch):
    warehouse = Warehouse(spark, scratch)
    sheet = spark.createDataFrame([_row("T1")], TRANSACTIONS)
    load.load_create(warehouse, "transactions", sheet)
    warehouse.create_view("stored", f"SELECT * FROM {warehouse.live_sql('raw', 'transactions')}")
    partial = os.path.join(scratch, "raw", "transactions", f"{COMMIT}=00000005-interrupted")
    sheet.write.parquet(partial)
    assert warehouse.read("raw", "transactions").count() == spark.table("stored").count() == 1
    # The folder is not this warehouse's own, so it is named and left alone.
    assert [os.path.basename(path) for path in warehouse.remove_unread("raw", "transactions")] == [os.path.basename(partial)]
    assert os.path.exists(partial)


def test_failed_rebuild_keeps_the_previous_mart(spark, scratch, sf_small):
    warehouse = Warehouse(spark, scratch)
    for name in ("transactions", "products", "distributors", "salespersons", "monthly_targets", "date_table"):
        load.load_create(warehouse, name, read_sheet(spark, sf_small, name))
    views = pipeline.publish_staging_views(warehouse)
    before = pipeline.publish_sales_mart(warehouse, views).count()
    failing = pipeline.build_sales_mart(views).withColumn(
        "quantity", F.when(F.col("transaction_id").isNotNull(), F.raise_error("stop")).cast("long")
    )
    with pytest.raises(Exception):
        warehouse.publish("mart_sales_performance", failing, partition_by=["year"])
    assert Warehouse(spark, scratch).read("mart", "mart_sales_performance").count() == before


def test_mart_refresh_equals_full_rebuild(spark, scratch, sf_small):
    warehouse = Warehouse(spark, scratch)
    for name in ("transactions", "products", "distributors", "salespersons", "monthly_targets", "date_table"):
        load.load_create(warehouse, name, read_sheet(spark, sf_small, name))
    views = pipeline.publish_staging_views(warehouse)
    pipeline.publish_sales_mart(warehouse, views)
    refreshed = pipeline.load_updates_and_refresh(warehouse, read_sheet(spark, sf_small, "transaction_updates"))
    rebuilt = pipeline.build_sales_mart(pipeline.publish_staging_views(warehouse))
    assert refreshed.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(refreshed).count() == 0


def test_mart_refresh_after_a_stop_between_load_and_refresh(spark, scratch, sf_small):
    warehouse = Warehouse(spark, scratch)
    for name in ("transactions", "products", "distributors", "salespersons", "monthly_targets", "date_table"):
        load.load_create(warehouse, name, read_sheet(spark, sf_small, name))
    pipeline.publish_sales_mart(warehouse, pipeline.publish_staging_views(warehouse))
    updates = read_sheet(spark, sf_small, "transaction_updates")
    assert load.load_incremental(warehouse, "transactions", updates).count() > 0
    restarted = Warehouse(spark, scratch)
    for _ in range(2):
        refreshed = pipeline.load_updates_and_refresh(restarted, updates)
        rebuilt = pipeline.build_sales_mart(pipeline.publish_staging_views(restarted))
        assert refreshed.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(refreshed).count() == 0
    assert len(restarted.live_commits("mart", pipeline.SALES_MART)) == 2


def test_quarantine_after_a_stop_between_its_writes(spark, scratch, sf_small, monkeypatch):
    sheets = [read_sheet(spark, sf_small, n) for n in ("transactions", "date_table", "products", "distributors", "salespersons")]
    create = Warehouse.create

    def stop_before_quarantine(self, layer, name, *args, **options):
        if name == "transactions_quarantine":
            raise RuntimeError("stopped")
        return create(self, layer, name, *args, **options)

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "create", stop_before_quarantine)
        with pytest.raises(RuntimeError, match="stopped"):
            load.load_with_quarantine(Warehouse(spark, scratch), *sheets)
    for _ in range(2):
        warehouse = Warehouse(spark, scratch)
        counts = load.load_with_quarantine(warehouse, *sheets)
        assert warehouse.read("raw", "transactions").count() == counts["loaded"]
        assert warehouse.read("raw", "transactions_quarantine").count() == counts["rejected"]
        assert sum(counts.values()) == sheets[0].count()


def test_elt_rerun_changes_nothing(spark, scratch, sf_small):
    sheets = {n: read_sheet(spark, sf_small, n) for n in ("transactions", "products", "distributors", "salespersons", "monthly_targets", "date_table")}
    first = pipeline.run_elt(spark, sheets, Warehouse(spark, scratch), fail_on_check=False).collect()
    second = pipeline.run_elt(spark, sheets, Warehouse(spark, scratch), fail_on_check=False).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    with pytest.raises(pipeline.DataTestFailure):
        pipeline.run_transform(spark, Warehouse(spark, scratch), fail_on_check=True)


def _same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_writes_only_the_rows_it_receives(spark, scratch, sf_small):
    warehouse = Warehouse(spark, scratch)
    stored = read_sheet(spark, sf_small, "transactions")
    updates = read_sheet(spark, sf_small, "transaction_updates")
    load.load_create(warehouse, "transactions", stored)
    warehouse.create_view("stored", f"SELECT * FROM {warehouse.live_sql('raw', 'transactions')}")
    expected = load.upsert_rows(stored, updates)
    assert _same_rows(load.upsert(warehouse, "transactions", updates), expected)
    assert _same_rows(spark.table("stored"), expected)
    small = updates.where(F.col("transaction_id").isNotNull()).orderBy("transaction_id").limit(2).withColumn(
        "transaction_status", F.lit("Returned")
    )
    merged = load.upsert(warehouse, "transactions", small)
    newest = warehouse.live_commits("raw", "transactions")[-1]
    written = spark.read.parquet(f"{warehouse.table_path('raw', 'transactions')}/{COMMIT}={newest.name}")
    assert written.count() == small.select("transaction_id").distinct().count()
    assert _same_rows(merged, load.upsert_rows(expected, small))
    # Merging small files leaves out superseded rows for good; later loads are not hidden by earlier merges.
    assert warehouse.compact("raw", "transactions")
    assert len(warehouse.live_commits("raw", "transactions")) == 1
    assert _same_rows(spark.table("stored"), load.upsert_rows(expected, small))
    load.load_append(warehouse, "transactions", small)
    assert spark.table("stored").count() == merged.count() + small.count()


def test_data_test_results_are_stored(spark, scratch, sf_small):
    sheets = {n: read_sheet(spark, sf_small, n) for n in ("transactions", "products", "distributors", "salespersons", "monthly_targets", "date_table")}
    pipeline.run_elt(spark, sheets, Warehouse(spark, scratch), fail_on_check=False)
    stored = Warehouse(spark, scratch).read("tests", pipeline.TEST_RESULTS)
    assert stored.count() == 5
    assert {r["check_name"] for r in stored.collect()} == {"not_null", "relationships", "unique"}


def test_a_new_session_finds_the_stored_tables(spark, scratch, sf_small):
    sheets = {n: read_sheet(spark, sf_small, n) for n in ("transactions", "products", "distributors", "salespersons", "monthly_targets", "date_table")}
    pipeline.run_elt(spark, sheets, Warehouse(spark, scratch), fail_on_check=False)
    session = spark.newSession()
    names = Warehouse(session, scratch).register_views()
    assert {"transactions", "mart_sales_performance", "mart_distributor_summary"} <= set(names)
    top = session.sql(
        "SELECT product_name, SUM(revenue_ngn) AS total_revenue FROM mart_sales_performance "
        "WHERE year = 2025 GROUP BY product_name ORDER BY total_revenue DESC NULLS LAST, product_name LIMIT 5"
    ).collect()
    assert len(top) == 5


def _stored_files(warehouse, layer, name) -> int:
    return sum(warehouse._size(layer, name, c)[0] for c in warehouse.live_commits(layer, name))


def test_number_of_files_follows_the_size_and_not_the_number_of_loads(spark, scratch, sf_small):
    warehouse = Warehouse(spark, scratch)
    sheet = read_sheet(spark, sf_small, "transactions")
    load.load_create(warehouse, "transactions", sheet.limit(0))
    part = F.pmod(F.xxhash64("transaction_id", "notes"), F.lit(12))
    for i in range(12):
        load.load_append(warehouse, "transactions", sheet.where(part == i))
    before = warehouse.read("raw", "transactions").collect()
    assert warehouse.compact("raw", "transactions")
    assert _stored_files(warehouse, "raw", "transactions") == 1
    assert not warehouse.compact("raw", "transactions")
    after = warehouse.read("raw", "transactions").collect()
    assert sorted(map(tuple, before), key=repr) == sorted(map(tuple, after), key=repr)
    # With a smaller file size the large file is left alone, and only new small ones are merged.
    large = warehouse.live_commits("raw", "transactions")[0].name
    size = warehouse._size("raw", "transactions", warehouse.live_commits("raw", "transactions")[0])[1]
    for i in range(3):
        load.load_append(warehouse, "transactions", sheet.where(part == i).limit(5))
    assert warehouse.compact("raw", "transactions", file_bytes=size)
    assert [c.name for c in warehouse.live_commits("raw", "transactions")][0] == large
    assert len(warehouse.live_commits("raw", "transactions")) == 2


def test_views_follow_loads_of_another_warehouse_object(spark, scratch, sf_small):
    first = Warehouse(spark, scratch)
    for name in ("transactions", "products", "distributors", "salespersons", "monthly_targets", "date_table"):
        load.load_create(first, name, read_sheet(spark, sf_small, name))
    pipeline.publish_staging_views(first)
    other = Warehouse(spark.newSession(), scratch)
    added = load.load_incremental(other, "transactions", read_sheet(other.spark, sf_small, "transaction_updates"))
    assert added.count() > 0
    expected = staging.stg_transactions(Warehouse(spark, scratch).read("raw", "transactions"))
    assert _same_rows(spark.table("stg_transactions"), expected)
    other.compact("raw", "transactions")
    assert spark.table("stg_transactions").count() == added.where("transaction_id IS NOT NULL").count() + staging.stg_transactions(
        read_sheet(spark, sf_small, "transactions")
    ).count()


def test_replace_removes_only_versions_this_object_wrote(spark, scratch):
    first_run = Warehouse(spark, scratch)
    sheet = spark.createDataFrame([_row("T1")], TRANSACTIONS)
    first_run.create("mart", "m", sheet)
    first_run.replace("mart", "m", sheet)
    # The first version was written by this object in this run, so it is gone.
    assert first_run.unread("mart", "m") == []
    second_run = Warehouse(spark, scratch)
    second_run.replace("mart", "m", sheet)
    # The version of the earlier run stays on disk; readers use the newest.
    assert len(second_run.unread("mart", "m")) == 1
    assert len(second_run.live_commits("mart", "m")) == 1
    assert second_run.read("mart", "m").count() == 1
    # Maintenance removes it, as this process wrote it.
    assert second_run.maintain() == [] and second_run.unread("mart", "m") == []


def test_nan_amounts_are_staged_as_zero(spark):
    rows = [_row("T1", revenue=float("nan")), _row("T2", revenue=None), _row("T3", revenue=2.675)]
    staged = staging.stg_transactions(spark.createDataFrame(rows, TRANSACTIONS))
    assert [str(r[0]) for r in staged.orderBy("transaction_id").select("revenue_ngn").collect()] == ["0.00", "0.00", "2.68"]
    assert staged.first()["unit_price_ngn"] is None


def test_partitions_are_written_side_by_side(spark, scratch, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    seen, write = [], DataFrameWriter.parquet
    setting = "spark.sql.maxConcurrentOutputFileWriters"

    def parquet(self, *args, **kwargs):
        seen.append(spark.conf.get(setting, None))
        return write(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    rows = spark.range(100).selectExpr("id", "id % 12 AS year")
    warehouse = Warehouse(spark, scratch)
    warehouse.create("mart", "sales", rows, partition_by=["year"])
    warehouse.append("mart", "sales", rows)
    assert warehouse.compact("mart", "sales")
    assert len(seen) == 3 and None not in seen
    assert spark.conf.get(setting, None) is None
    assert sorted(map(tuple, warehouse.read("mart", "sales").collect())) == sorted(2 * [tuple(r) for r in rows.collect()])
