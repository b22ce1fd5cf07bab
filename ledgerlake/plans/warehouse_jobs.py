"""Load, publish and ELT jobs run against a fresh warehouse built from a folder of sheets.

Each function takes ``(spark, folder)``: it reads the landed sheets from
``folder``, works in a new warehouse under the session's shared checkpoint
folder, and returns what it reads back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import load_quality, reach, staging, trends
from ledgerlake.plans import backfill, load, pipeline
from ledgerlake.plans.warehouse import Warehouse, scratch_folder
from ledgerlake.schemas import FACT_TABLE, WORKBOOK_TABLES
from ledgerlake.sources.tables import read_sheet

MART_SHEETS = tuple(name for name in WORKBOOK_TABLES if name != staging.stg_targets.table)


def sheets_from_folder(spark: SparkSession, folder: str, names=WORKBOOK_TABLES) -> dict[str, DataFrame]:
    return {name: read_sheet(spark, folder, name) for name in names}


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def load_raw_create(spark: SparkSession, folder: str) -> DataFrame:
    """Create the six raw tables from their sheets and describe what was stored."""
    warehouse = new_warehouse(spark)
    sheets = sheets_from_folder(spark, folder)
    for name, sheet in sheets.items():
        load.load_create(warehouse, name, sheet)
    stored = [(name, warehouse.read(load.RAW, name)) for name in sheets]
    counts = pipeline.count_objects([(load.RAW, name, df) for name, df in stored])
    columns = spark.createDataFrame([(name, df.columns) for name, df in stored], "table_name string, columns array<string>")
    return counts.select(F.col("name").alias("table_name"), "row_count").join(columns, "table_name")


def load_transaction_updates_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Store the transactions sheet, then load the later sheet incrementally; all stored rows."""
    warehouse = new_warehouse(spark)
    load.load_create(warehouse, FACT_TABLE, read_sheet(spark, folder, "transactions"))
    load.load_incremental(warehouse, FACT_TABLE, read_sheet(spark, folder, "transaction_updates"))
    return warehouse.read(load.RAW, FACT_TABLE)


def upsert_transaction_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Store the transactions sheet, then merge the later sheet by transaction id."""
    warehouse = new_warehouse(spark)
    load.load_create(warehouse, FACT_TABLE, read_sheet(spark, folder, "transactions"))
    return load.upsert(warehouse, FACT_TABLE, read_sheet(spark, folder, "transaction_updates"))


def quarantine_bad_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid transactions and quarantine the others; the quarantined rows with reasons."""
    warehouse = new_warehouse(spark)
    load.load_with_quarantine(
        warehouse,
        read_sheet(spark, folder, "transactions"),
        read_sheet(spark, folder, "date_table"),
        read_sheet(spark, folder, "products"),
        read_sheet(spark, folder, "distributors"),
        read_sheet(spark, folder, "salespersons"),
    )
    return warehouse.read(load.RAW, "transactions_quarantine")


def publish_mart_atomic(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sheets, publish the sales mart twice, and read it through its public name."""
    warehouse = new_warehouse(spark)
    for name, sheet in sheets_from_folder(spark, folder).items():
        load.load_sheet(warehouse, name, sheet)
    views = pipeline.publish_staging_views(warehouse)
    pipeline.publish_sales_mart(warehouse, views)
    pipeline.publish_sales_mart(warehouse, views)
    return spark.table(pipeline.SALES_MART)


def mart_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the mart, load the later fact sheet incrementally, append only its mart rows."""
    warehouse = new_warehouse(spark)
    for name, sheet in sheets_from_folder(spark, folder).items():
        load.load_sheet(warehouse, name, sheet)
    views = pipeline.publish_staging_views(warehouse)
    pipeline.publish_sales_mart(warehouse, views)
    return pipeline.load_updates_and_refresh(warehouse, read_sheet(spark, folder, "transaction_updates"))


def run_elt(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job on an empty warehouse: incremental loads, data tests that do not fail the run."""
    warehouse = new_warehouse(spark)
    return pipeline.run_elt(spark, sheets_from_folder(spark, folder), warehouse, incremental=True, fail_on_check=False)


def run_elt_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job twice on the same sheets; the second run changes no table."""
    warehouse = new_warehouse(spark)
    sheets = sheets_from_folder(spark, folder)
    pipeline.run_elt(spark, sheets, warehouse, incremental=True, fail_on_check=False)
    return pipeline.run_elt(spark, sheets, Warehouse(spark, warehouse.root), incremental=True, fail_on_check=False)


def run_elt_append_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job twice in append mode: the fact sheet is stored twice."""
    warehouse = new_warehouse(spark)
    sheets = sheets_from_folder(spark, folder)
    pipeline.run_elt(spark, sheets, warehouse, incremental=False, fail_on_check=False)
    return pipeline.run_elt(spark, sheets, Warehouse(spark, warehouse.root), incremental=False, fail_on_check=False)


def run_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw tables once, then rebuild staging and marts from storage."""
    warehouse = new_warehouse(spark)
    for name, sheet in sheets_from_folder(spark, folder).items():
        load.load_create(warehouse, name, sheet)
    return pipeline.run_transform(spark, Warehouse(spark, warehouse.root), fail_on_check=False)


def jdbc_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write staged products to an in-process Derby database and read them back in four partitions.

    Derby runs inside the Spark JVM (``jdbc:derby:memory:``), so no server or
    port is involved; any JDBC URL with a driver on the classpath works the
    same way.
    """
    from ledgerlake.operators.staging import stg_products
    from ledgerlake.sources.jdbc import round_trip

    url = f"jdbc:derby:memory:ledgerlake_{uuid.uuid4().hex[:12]};create=true"
    products = stg_products(read_sheet(spark, folder, "products"))
    back = round_trip(products, url, "STG_PRODUCTS", "pack_size", 4, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})
    return back.select(*[back[f.name].cast(f.dataType).alias(f.name) for f in products.schema.fields])


def _loaded_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = new_warehouse(spark)
    for name, sheet in sheets_from_folder(spark, folder).items():
        load.load_sheet(warehouse, name, sheet)
    return warehouse


def stg_transactions_view(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact sheet and publish its staging model as a view, read through that view."""
    warehouse = new_warehouse(spark)
    load.load_create(warehouse, FACT_TABLE, read_sheet(spark, folder, FACT_TABLE))
    pipeline.publish_staging_view(warehouse, "stg_transactions")
    return spark.table("stg_transactions")


def live_staging_views(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the staged fact as a view, load more rows and merge the files, then read the same view."""
    warehouse = new_warehouse(spark)
    load.load_create(warehouse, FACT_TABLE, read_sheet(spark, folder, FACT_TABLE))
    pipeline.publish_staging_view(warehouse, "stg_transactions")
    # The view belongs to no warehouse object: the load may come from anywhere.
    other = Warehouse(spark, warehouse.root)
    load.load_incremental(other, FACT_TABLE, read_sheet(spark, folder, "transaction_updates"))
    other.maintain()
    return spark.table("stg_transactions")


def mart_sales_performance_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sheets, rebuild the sales mart in full as a stored version, and read it back."""
    warehouse = _loaded_warehouse(spark, folder)
    return pipeline.publish_sales_mart(warehouse, pipeline.publish_staging_views(warehouse))


def mart_distributor_summary_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sales mart, rebuild the distributor summary in full from the stored mart, read it back."""
    warehouse = _loaded_warehouse(spark, folder)
    pipeline.publish_sales_mart(warehouse, pipeline.publish_staging_views(warehouse))
    return pipeline.publish_summary_mart(warehouse)


def _mart_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """The staging models that the sales mart is made of, over the rows stored now."""
    return {view: m(warehouse.read(load.RAW, m.table)) for view, m in staging.STAGING_MODELS.items() if m.table in MART_SHEETS}


def mart_business_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the sales mart, rebuild the monthly KPI mart in full from it, and read it back."""
    warehouse = new_warehouse(spark)
    for name, sheet in sheets_from_folder(spark, folder, MART_SHEETS).items():
        load.load_sheet(warehouse, name, sheet)
    sales = pipeline.publish_sales_mart(warehouse, _mart_models(warehouse))
    return warehouse.publish("mart_business_kpis", trends.business_kpis(sales))


def distributor_reach_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store one summary of the buying distributors per day, then answer all periods from the summaries."""
    warehouse = new_warehouse(spark)
    daily = warehouse.publish("daily_reach", reach.daily_reach(staging.stg_transactions(read_sheet(spark, folder, FACT_TABLE))))
    return reach.reach_by_period(daily, staging.stg_date(read_sheet(spark, folder, "date_table")).select("date"))


def run_elt_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Build an empty warehouse from a history of deliveries; the log of what each load did."""
    sheets = sheets_from_folder(spark, folder, [t for t in WORKBOOK_TABLES if t != FACT_TABLE])
    return backfill.run_backfill(spark, read_sheet(spark, folder, "transaction_deliveries"), sheets, new_warehouse(spark))


def restate_published_months(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both marts, merge the later sheet's corrections, and report how much each published month changed."""
    warehouse = new_warehouse(spark)
    sheets = sheets_from_folder(spark, folder, MART_SHEETS)
    fact = sheets.pop(FACT_TABLE)
    warehouse.create(load.RAW, FACT_TABLE, load.upsert_rows(fact, fact.limit(0)), key=load.KEY, unique=True)
    for name, sheet in sheets.items():
        load.load_create(warehouse, name, sheet)
    pipeline.publish_sales_mart(warehouse, _mart_models(warehouse))
    pipeline.publish_summary_mart(warehouse)
    updates = read_sheet(spark, folder, "transaction_updates")
    return pipeline.merge_updates_and_restate(warehouse, updates, lambda: _mart_models(warehouse))


def load_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every delivery, store the measurements, and flag those that depart from the deliveries before."""
    dimensions = {f"{name[:-1]}_id": read_sheet(spark, folder, name) for name in ("products", "distributors", "salespersons")}
    measured = load_quality.load_measurements(read_sheet(spark, folder, "transaction_deliveries"), dimensions)
    return new_warehouse(spark).publish("load_quality", load_quality.load_alerts(measured))
