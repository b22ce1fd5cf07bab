"""Load a folder of workbook exports, each file once, and whole or not at all."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.deliveries import replay
from ledgerlake.plans import load
from ledgerlake.plans.warehouse import LOADS, Warehouse
from ledgerlake.schemas import FACT_TABLE, schema_for
from ledgerlake.session import reliable_checkpoint
from ledgerlake.sources.workbook import try_workbook_sheet, workbook_names

LOG_TABLE = "workbook_log"


def load_workbook_folder(warehouse: Warehouse, folder: str) -> DataFrame:
    """Add the transactions of all workbooks in ``folder`` that are not loaded yet; the log of all runs.

    Files count in the order of their names, each like an incremental load of
    its own.  One that can't be read or lacks a declared column stores nothing,
    is logged with the reason and tried again by the next run.  All files of a
    run are read and stored together, however many there are.

    Rows and log are written one after the other with the same note, so a run
    that stopped in between is completed by the next one and adds nothing twice.
    """
    spark = warehouse.spark
    files, run = workbook_names(spark, folder), 1
    if warehouse.exists(load.RAW, LOG_TABLE):
        log = warehouse.read(load.RAW, LOG_TABLE)
        run = log.agg(F.max("run")).first()[0] + 1
        for done in log.where("loaded").select("file").collect():
            files.pop(done["file"], None)
    if not files:
        return warehouse.read(load.RAW, LOG_TABLE)

    schema = schema_for(FACT_TABLE)
    rows = reliable_checkpoint(try_workbook_sheet(spark, list(files.values()), FACT_TABLE, schema))
    # One row per file from here on, but for the transactions themselves.
    outcomes = rows.where("outcome IS NOT NULL").select("file", "outcome", F.row_number().over(Window.orderBy("file")).alias("turn"))
    taken = outcomes.where("outcome = 'read'").select(F.col("file").alias("load_id"), "turn")
    sent = rows.where("outcome IS NULL").drop("outcome").withColumnRenamed("file", "load_id")

    names = [r["load_id"] for r in taken.orderBy("turn").collect()]
    note = {LOADS: [hashlib.sha256(repr((run, names)).encode()).hexdigest()]}
    live = warehouse.live_commits(load.RAW, FACT_TABLE)
    earlier = [c for c in live if c.notes.get(LOADS) != note[LOADS]]
    stored = warehouse.read(load.RAW, FACT_TABLE, earlier) if earlier else spark.createDataFrame([], schema)
    added = reliable_checkpoint(replay(sent, taken, stored)[0])
    if live == earlier:
        write = warehouse.append if live else warehouse.create
        write(load.RAW, FACT_TABLE, added.drop("turn"), key=load.KEY, notes=note)

    received = sent.groupBy(F.col("load_id").alias("file")).agg(F.count("*").alias("received"))
    log = outcomes.join(received, "file", "left").join(added.groupBy("turn").agg(F.count("*").alias("added")), "turn", "left")
    is_read = F.col("outcome") == "read"
    log = log.select(
        F.lit(run).alias("run"),
        "file",
        is_read.alias("loaded"),
        F.when(~is_read, F.col("outcome")).alias("reason"),
        *[F.when(is_read, F.coalesce(c, F.lit(0))).otherwise(0).cast("bigint").alias(c) for c in ("received", "added")],
    )
    write = warehouse.append if warehouse.exists(load.RAW, LOG_TABLE) else warehouse.create
    write(load.RAW, LOG_TABLE, log, notes=note)
    return warehouse.read(load.RAW, LOG_TABLE)
