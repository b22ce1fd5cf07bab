"""The whole ELT job and the transform-only job, as ordinary Spark jobs.

``run_elt`` loads every sheet of a workbook with the load policy (create a
missing table; append new fact rows; skip existing dimensions), then runs
``run_transform``: it publishes the six staging views, rebuilds both marts as
new stored versions, runs the five data tests and reports row counts.

Every raw load and every mart version is one atomic commit, so a run that
stops at any point and is started again ends like one uninterrupted run:
completed loads are kept, an interrupted load is ignored and redone, and
readers only ever see complete mart versions.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import marts, quality, restatement, staging
from ledgerlake.plans.load import KEY, RAW, conform, load_incremental, load_sheet, upsert
from ledgerlake.plans.warehouse import LOADS, Warehouse
from ledgerlake.schemas import FACT_TABLE, WORKBOOK_TABLES
from ledgerlake.session import reliable_checkpoint

MART = "mart"
SALES_MART = "mart_sales_performance"
SUMMARY_MART = "mart_distributor_summary"
TEST_RESULTS = "data_test_results"
STAGING_ORDER = ("stg_transactions", "stg_products", "stg_distributors", "stg_salespersons", "stg_targets", "stg_date")

# A callback told about each completed step, e.g. for progress reporting.
StepHook = Callable[[str, str], None]


class DataTestFailure(RuntimeError):
    """Raised after publishing when a data test fails and failing is requested."""


def _noop(layer: str, name: str) -> None:
    return None


def publish_staging_view(warehouse: Warehouse, view: str) -> None:
    """Register one staging model over its stored raw table as a session view, evaluated anew on each read."""
    model = staging.STAGING_MODELS[view]
    warehouse.create_view(view, model.sql(warehouse.live_sql(RAW, model.table)))


def publish_staging_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the staging models over the stored raw tables as session views.

    Each read of a view finds the rows stored at that moment, whoever loaded
    them.  Returns the models over the rows that are stored now.
    """
    # Spark looks at the files of each table once; the tables needn't wait for each other.
    with ThreadPoolExecutor(len(staging.STAGING_MODELS)) as pool:
        list(pool.map(lambda view: publish_staging_view(warehouse, view), staging.STAGING_MODELS))
    return {view: model(warehouse.read(RAW, model.table)) for view, model in staging.STAGING_MODELS.items()}


def build_sales_mart(views: dict[str, DataFrame]) -> DataFrame:
    return marts.mart_sales_performance(
        views["stg_transactions"],
        views["stg_products"],
        views["stg_distributors"],
        views["stg_salespersons"],
        views["stg_date"],
    )


def publish_sales_mart(warehouse: Warehouse, views: dict[str, DataFrame]) -> DataFrame:
    """Rebuild the sales mart as a new version partitioned by year and switch readers to it."""
    loads = [load for c in warehouse.live_commits(RAW, FACT_TABLE) for load in c.holds]
    return warehouse.publish(SALES_MART, build_sales_mart(views), partition_by=["year"], key=KEY, notes={LOADS: loads})


def refresh_sales_mart(warehouse: Warehouse, views: dict[str, DataFrame]) -> DataFrame:
    """Add the mart rows of the fact loads that the stored mart lacks, without a rebuild.

    The mart notes which loads its rows come from, so a refresh also catches up
    on loads of earlier runs that stopped before theirs.  Only the missing loads
    are staged and joined to the dimensions; the result is one more load of
    the stored mart, which stays readable throughout.  The outcome equals a full
    rebuild as long as the dimensions are unchanged, which the skip-existing
    policy guarantees.  Facts merged by id are merged into the mart by id.  If
    they came together with appended ones, or stored facts were replaced, the
    mart is rebuilt.
    """
    present = warehouse.notes(MART, SALES_MART, LOADS)
    live = warehouse.live_commits(RAW, FACT_TABLE)
    missing = [c for c in live if not present.issuperset(c.holds)]
    replaced = present - {load for c in live for load in c.holds}
    merged = bool(missing) and all(c.merges for c in missing) and warehouse.live_commits(MART, SALES_MART)[0].key == KEY
    if not present or replaced or any((c.merges and not merged) or present.intersection(c.holds) for c in missing):
        return publish_sales_mart(warehouse, views)
    if missing:
        new_rows = build_sales_mart(
            views | {"stg_transactions": staging.stg_transactions(warehouse.read(RAW, FACT_TABLE, missing))}
        )
        write = warehouse.merge if merged else warehouse.append
        # An id can have several mart rows, so the mart never promises to have each once.
        write(MART, SALES_MART, new_rows, unique=False, notes={LOADS: [load for c in missing for load in c.holds]})
    return warehouse.read(MART, SALES_MART)


def publish_summary_mart(warehouse: Warehouse) -> DataFrame:
    """Rebuild the distributor summary from the stored sales mart and switch readers to it."""
    return warehouse.publish(SUMMARY_MART, marts.mart_distributor_summary(warehouse.read(MART, SALES_MART)))


def count_objects(objects: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Row counts of several tables computed together as one Spark job."""
    counted = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("name"), "row_count"
    ) for layer, name, df in objects]
    rows = reduce(DataFrame.unionByName, counted).collect()
    spark = objects[0][2].sparkSession
    return spark.createDataFrame(
        [(r["layer"], r["name"], int(r["row_count"])) for r in rows], "layer string, name string, row_count bigint"
    )


def run_transform(
    spark: SparkSession, warehouse: Warehouse, fail_on_check: bool = True, on_step: StepHook = _noop
) -> DataFrame:
    """Rebuild staging views and both marts from the stored raw tables, then run the data tests.

    Returns one row per rebuilt object with its row count.  With
    ``fail_on_check`` a failing test raises after the marts are published.
    """
    views = publish_staging_views(warehouse)
    on_step("staging", "views")
    sales = publish_sales_mart(warehouse, views)
    on_step(MART, SALES_MART)
    summary = publish_summary_mart(warehouse)
    on_step(MART, SUMMARY_MART)
    checks = quality.check_suite(views["stg_transactions"], views["stg_products"], views["stg_distributors"])
    results = checks.collect()
    # The five result rows are kept as a stored table (and a view), one version per run.
    warehouse.publish(TEST_RESULTS, spark.createDataFrame(results, checks.schema), layer="tests")
    on_step("tests", "check_suite")
    objects = [("staging", name, views[name]) for name in STAGING_ORDER]
    objects += [(MART, SALES_MART, sales), (MART, SUMMARY_MART, summary)]
    report = count_objects(objects)
    failed = [r for r in results if not r["passed"]]
    if failed and fail_on_check:
        names = ", ".join(f"{r['model']}.{r['column_name']} {r['check_name']} ({r['failures']})" for r in failed)
        raise DataTestFailure(f"data tests failed: {names}")
    return report


def run_elt(
    spark: SparkSession,
    sheets: dict[str, DataFrame],
    warehouse: Warehouse,
    incremental: bool = True,
    fail_on_check: bool = True,
    on_step: StepHook = _noop,
) -> DataFrame:
    """Load every sheet, rebuild staging and marts, run the data tests, report row counts.

    ``sheets`` maps lower-cased sheet names to their rows (for example from
    ``read_all_workbook_sheets``).  The six known sheets load first; any other
    sheet is stored as a raw table of its own name under the skip-existing
    policy.  Raw tables are reported with the staging and mart objects.
    """
    order = [t for t in WORKBOOK_TABLES if t in sheets] + sorted(t for t in sheets if t not in WORKBOOK_TABLES)
    for table in order:
        load_sheet(warehouse, table, sheets[table], incremental=incremental)
        on_step(RAW, table)
    transformed = run_transform(spark, warehouse, fail_on_check=fail_on_check, on_step=on_step)
    raw_counts = count_objects([(RAW, t, warehouse.read(RAW, t)) for t in order])
    return raw_counts.unionByName(transformed)


def load_updates_and_refresh(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Incrementally load a later fact sheet and append only new rows to the sales mart."""
    load_incremental(warehouse, FACT_TABLE, updates)
    return refresh_sales_mart(warehouse, publish_staging_views(warehouse))


def merge_updates_and_restate(warehouse: Warehouse, updates: DataFrame, views: Callable[[], dict[str, DataFrame]]) -> DataFrame:
    """Merge a later fact sheet by transaction id, bring both marts up to date, and report the change per published month.

    ``views`` gives the staging models over the rows stored when it is called.
    What was published is summed up before anything changes.  The sales mart
    receives the rows of merged transactions only and can be read throughout.
    Merging a sheet again reports no change.
    """
    published = warehouse.read(MART, SALES_MART)
    before = reliable_checkpoint(restatement.published_figures(published))
    ids = conform(updates, FACT_TABLE).where(F.col(KEY).isNotNull()).select(KEY).distinct()
    new_ids = reliable_checkpoint(ids.join(published.select(KEY), KEY, "left_anti"))
    upsert(warehouse, FACT_TABLE, updates)
    sales = refresh_sales_mart(warehouse, views())
    publish_summary_mart(warehouse)
    return restatement.restated_figures(before, sales, new_ids)
