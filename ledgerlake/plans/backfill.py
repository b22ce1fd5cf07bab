"""Build a warehouse from a history of deliveries, as if each had been loaded when it came."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import deliveries as feed
from ledgerlake.plans import load, pipeline
from ledgerlake.plans.warehouse import LOADS, Warehouse
from ledgerlake.schemas import FACT_TABLE, schema_for
from ledgerlake.session import reliable_checkpoint

LOG_TABLE = "load_log"


def load_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    """Store what incremental loads of all ``deliveries`` in turn would store, and log each load.

    Loads in the log are skipped, so running the job again adds nothing, and
    new loads go on from the stored rows.  The rows and the log are written one
    after the other, both with a note of the loads that they cover: a run that
    stopped in between writes the log of the rows already stored.
    """
    spark = warehouse.spark
    if warehouse.exists(load.RAW, LOG_TABLE):
        deliveries = deliveries.join(warehouse.read(load.RAW, LOG_TABLE).select("load_id"), "load_id", "left_anti")
    loads = reliable_checkpoint(feed.ordered_loads(deliveries))
    ids = [r["load_id"] for r in loads.select("load_id").orderBy("turn").collect()]
    if not ids:
        return warehouse.read(load.RAW, LOG_TABLE)
    note = {LOADS: [hashlib.sha256(repr(ids).encode()).hexdigest()]}
    live = warehouse.live_commits(load.RAW, FACT_TABLE)
    earlier = [c for c in live if c.notes.get(LOADS) != note[LOADS]]
    stored = warehouse.read(load.RAW, FACT_TABLE, earlier) if earlier else spark.createDataFrame([], schema_for(FACT_TABLE))
    added, changed = feed.replay(deliveries, loads, stored)
    added = reliable_checkpoint(added)
    write = warehouse.append if live else warehouse.create
    if live == earlier:
        write(load.RAW, FACT_TABLE, added.drop("turn"), key=load.KEY, notes=note)
    log = feed.load_log(loads, added, changed, stored.count())
    write = warehouse.append if warehouse.exists(load.RAW, LOG_TABLE) else warehouse.create
    write(load.RAW, LOG_TABLE, log, notes=note)
    return warehouse.read(load.RAW, LOG_TABLE)


def run_backfill(spark: SparkSession, deliveries: DataFrame, sheets: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Load the dimension ``sheets`` and all ``deliveries``, then rebuild staging and marts and run the data tests.

    Returns the load log: one row per load.
    """
    for table, sheet in sheets.items():
        load.load_skip_existing(warehouse, table, sheet)
    log = load_deliveries(warehouse, deliveries)
    pipeline.run_transform(spark, warehouse, fail_on_check=False)
    return log
