"""Paths taken at large scale: shuffle joins beyond the broadcast bound, and pruned reads of the stored mart."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import functions as F

from ledgerlake.operators import marts, reports
from ledgerlake.operators.joins import join_dimension
from ledgerlake.plans import load, pipeline
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import WORKBOOK_TABLES
from ledgerlake.sources.tables import SheetFolder, read_sheet


def _plan(df) -> str:
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def no_size_based_broadcast(spark):
    """Turn off Spark's own size-based broadcasting, as for dimensions far above the bound."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_mart_is_the_same_when_no_dimension_may_be_broadcast(spark, sf_small):
    f = SheetFolder(spark, sf_small)
    args = (f.transactions(), f.products(), f.distributors(), f.salespersons(), f.calendar())
    broadcast = marts.mart_sales_performance(*args).collect()
    with no_size_based_broadcast(spark):
        shuffled = marts.mart_sales_performance(*args)
        assert "SortMergeJoin" in _plan(shuffled) and "BroadcastExchange" not in _plan(shuffled)
        shuffled_rows = shuffled.collect()
    assert sorted(map(tuple, broadcast), key=repr) == sorted(map(tuple, shuffled_rows), key=repr)


def test_rows_without_a_key_are_spread_over_tasks(spark):
    # A made-up fact where most rows have no distributor, joined by shuffle.
    fact = spark.range(20_000).select(
        F.when(F.col("id") % 10 > 6, F.concat(F.lit("D"), (F.col("id") % 500).cast("string"))).alias("distributor_id"), "id"
    )
    dim = spark.range(400).select(F.concat(F.lit("D"), F.col("id").cast("string")).alias("d_id"), F.col("id").alias("n"))
    with no_size_based_broadcast(spark):
        joined = join_dimension(fact, dim, "distributor_id", "d_id", spread_by="id")
        plain = fact.join(dim, F.col("distributor_id") == F.col("d_id"), "left")
        assert joined.exceptAll(plain).count() == 0 and plain.exceptAll(joined).count() == 0
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            by_task = joined.groupBy(F.spark_partition_id()).agg(F.count_if(F.col("distributor_id").isNull()).alias("bare"))
            assert by_task.where("bare > 0").count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
        finally:
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_staging_view_follows_appends_and_compaction(spark, scratch, sf_small):
    warehouse = Warehouse(spark, scratch)
    for name in ("transactions", "products", "distributors", "salespersons", "monthly_targets", "date_table"):
        load.load_create(warehouse, name, read_sheet(spark, sf_small, name))
    pipeline.publish_staging_views(warehouse)
    before = spark.table("stg_transactions").count()
    warehouse.append("raw", "transactions", read_sheet(spark, sf_small, "transactions"))
    assert spark.table("stg_transactions").count() == 2 * before
    warehouse.compact("raw", "transactions")
    assert spark.table("stg_transactions").count() == 2 * before


def test_stored_mart_reads_only_the_requested_year(spark, scratch, sf_small):
    warehouse = Warehouse(spark, scratch)
    for name in ("transactions", "products", "distributors", "salespersons", "monthly_targets", "date_table"):
        load.load_create(warehouse, name, read_sheet(spark, sf_small, name))
    pipeline.publish_sales_mart(warehouse, pipeline.publish_staging_views(warehouse))
    stored = warehouse.read("mart", "mart_sales_performance")
    top = reports.top_products_by_year(stored)
    plan = _plan(top)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert "TakeOrderedAndProject" in plan
    from_folder = reports.top_products_by_year(SheetFolder(spark, sf_small).sales())
    assert [tuple(r) for r in top.collect()] == [tuple(r) for r in from_folder.collect()]


def test_reports_over_the_warehouse_match_reports_over_sheets(spark, scratch, sf_small):
    from ledgerlake.plans import folder_reports
    from ledgerlake.sources.tables import WarehouseTables

    sheets = {n: read_sheet(spark, sf_small, n) for n in ("transactions", "products", "distributors", "salespersons", "monthly_targets", "date_table")}
    warehouse = Warehouse(spark, scratch)
    pipeline.run_elt(spark, sheets, warehouse, fail_on_check=False)
    source = WarehouseTables(spark, Warehouse(spark, scratch))
    for name in ("top_products_by_year", "rolling_category_revenue", "distributor_rank_in_region", "check_suite", "orphan_key_report"):
        job = getattr(folder_reports, name)
        a = sorted(map(tuple, job(spark, source).collect()), key=repr)
        b = sorted(map(tuple, job(spark, sf_small).collect()), key=repr)
        assert a == b, name


def test_command_line_runs_the_job_and_a_report(spark, scratch, sf_small):
    import os

    from ledgerlake.__main__ import main

    warehouse = os.path.join(scratch, "warehouse")
    assert main(["run-elt", "--sheets", sf_small, "--warehouse", warehouse, "--no-fail-on-check"]) == 0
    output = os.path.join(scratch, "top")
    assert main(["report", "top_products_by_year", "--warehouse", warehouse, "--output", output]) == 0
    assert spark.read.parquet(output).count() == 5


def test_shuffled_anti_join_finds_the_same_orphans(spark):
    from ledgerlake.operators.quality import check_relationships

    # Made-up child rows: one key holds a third of them, a few keys have no parent.
    child = spark.range(30_000).select(
        F.col("id").cast("string").alias("row_id"),
        F.when(F.col("id") % 3 == 0, F.lit("KA")).otherwise(F.concat(F.lit("D"), (F.col("id") % 700).cast("string"))).alias("k"),
    )
    parent = spark.range(650).select(F.concat(F.lit("D"), F.col("id").cast("string")).alias("k")).unionByName(
        spark.range(1).select(F.lit("KA").alias("k"))
    )
    with no_size_based_broadcast(spark):
        parent_keys = parent.withColumnRenamed("k", "pk")
        orphans = join_dimension(child, parent_keys, "k", "pk", "left_anti")
        expected = child.join(parent_keys, F.col("k") == F.col("pk"), "left_anti")
        assert orphans.exceptAll(expected).count() == 0 and expected.exceptAll(orphans).count() == 0
        assert check_relationships(child, "k", parent, "k", ["row_id", "k"]).count() == expected.count()


def test_orphan_keys_are_counted_before_any_row_moves(spark, sf_small):
    from ledgerlake.plans import folder_reports

    expected = sorted(map(tuple, folder_reports.orphan_key_report(spark, sf_small).collect()))
    with no_size_based_broadcast(spark):
        report = folder_reports.orphan_key_report(spark, sf_small)
        # An anti-join would be made row by row, before the rows of a key are combined.
        assert "LeftAnti" not in _plan(report)
        assert sorted(map(tuple, report.collect())) == expected


def test_no_report_plans_a_cross_join(spark, sf_small):
    import inspect

    from ledgerlake.plans import folder_reports

    names = [
        n for n, f in vars(folder_reports).items()
        if inspect.isfunction(f) and f.__module__ == folder_reports.__name__ and not n.startswith("_")
    ]
    assert len(names) > 50
    for name in names:
        plan = _plan(getattr(folder_reports, name)(spark, sf_small))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_command_line_compacts_a_table(spark, scratch, sf_small):
    import os

    from ledgerlake.__main__ import main

    warehouse = os.path.join(scratch, "warehouse")
    assert main(["run-elt", "--sheets", sf_small, "--warehouse", warehouse, "--no-fail-on-check"]) == 0
    assert main(["run-elt", "--sheets", sf_small, "--warehouse", warehouse, "--no-fail-on-check", "--append"]) == 0
    stored = Warehouse(spark, warehouse)
    before = stored.read("raw", "transactions").count()
    assert len(stored.live_commits("raw", "transactions")) == 2
    assert main(["compact", "--warehouse", warehouse, "raw.transactions"]) == 0
    assert len(stored.live_commits("raw", "transactions")) == 1
    assert stored.read("raw", "transactions").count() == before


def test_marts_are_published_without_sorting_their_rows_by_year(spark, scratch, sf_small, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    settings, write = {}, DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        settings[path.split("/mart/")[-1].split("/")[0]] = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    sheets = {n: read_sheet(spark, sf_small, n) for n in WORKBOOK_TABLES}
    for _ in range(2):
        pipeline.run_elt(spark, sheets, Warehouse(spark, scratch), incremental=False, fail_on_check=False)
    assert settings["mart_sales_performance"] is not None
    assert Warehouse(spark, scratch).read("raw", "transactions").count() == 2 * sheets["transactions"].count()


def test_merge_looks_up_repeated_ids_without_shuffling_the_table(spark, scratch, sf_small, monkeypatch):
    looked_up, merged = [], load.upsert_rows

    def upsert_rows(repeated, incoming, key):
        looked_up.append(_plan(repeated))
        return merged(repeated, incoming, key)

    monkeypatch.setattr(load, "upsert_rows", upsert_rows)
    warehouse, sheet = Warehouse(spark, scratch), read_sheet(spark, sf_small, "transactions")
    load.load_create(warehouse, "transactions", sheet)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")  # far less than the table's ids
    try:
        result = load.upsert(warehouse, "transactions", sheet.limit(10))
        assert result.count() == sheet.where("transaction_id IS NOT NULL").select("transaction_id").distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in looked_up[0] and "SortMergeJoin" not in looked_up[0]


def test_marts_are_published_without_sorting_their_rows_by_dimension_key(spark, scratch, sf_small, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    plans, write = [], DataFrameWriter.parquet

    def parquet(self, path, *args, **kwargs):
        if "/mart/mart_sales_performance/ledger_commit" in path:
            self._df.collect()
            plans.append(_plan(self._df).partition("Initial Plan")[0])
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet)
    warehouse = Warehouse(spark, scratch)
    for name in WORKBOOK_TABLES:
        load.load_create(warehouse, name, read_sheet(spark, sf_small, name))
    with no_size_based_broadcast(spark):
        pipeline.publish_sales_mart(warehouse, pipeline.publish_staging_views(warehouse))
    assert "ShuffledHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
