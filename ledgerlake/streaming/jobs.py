"""Streaming ingestion and reporting of transaction files.

All jobs read a folder of Parquet transaction files as a stream, keep their
progress in a checkpoint folder (so a stopped job resumes where it left
off), and write each micro-batch atomically:

* ``start_transaction_ingest``: stores each transaction id once.  Streaming
  de-duplication keeps the ids seen so far in the state store, spread over
  the shuffle partitions; the file sink commits each batch through its
  metadata log, so readers never see a partial or repeated batch.
* ``start_transaction_ingest_into_warehouse``: the same promise without
  state: each batch is added to a warehouse table with the incremental-load
  rule, so the stored table remembers the ids.
* ``start_daily_revenue``: running revenue and row counts per day.  Without a
  watermark late rows of any age update their own day; the per-day state is
  bounded by the number of calendar days.  Each batch's changed days are
  merged into a stored table as one atomic commit.
* ``start_updates_merge``: a later transactions sheet is merged into the
  stored fact by transaction id, batch by batch.  The merge is idempotent,
  so a replayed batch changes nothing.
* ``start_windowed_region_revenue``: hourly revenue per distributor region
  with a watermark that closes windows and drops rows arriving too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.functions.columns import exact_sum
from ledgerlake.operators.staging import stg_distributors, stg_transactions
from ledgerlake.plans.load import RAW, load_create, load_incremental, one_row_per_id, upsert
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.schemas import FACT_TABLE, TRANSACTIONS
from ledgerlake.session import reliable_checkpoint

_HDFS_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"


def _prefer_rocksdb(spark: SparkSession) -> None:
    """Keep large de-duplication state off the JVM heap unless another store was chosen."""
    if spark.conf.get(_STATE_STORE_KEY, _HDFS_STATE_STORE) == _HDFS_STATE_STORE:
        spark.conf.set(_STATE_STORE_KEY, _ROCKSDB_STATE_STORE)


def _trigger(writer, available_now: bool):
    """Run continuously, or (``available_now``) process what has arrived and stop."""
    return writer.trigger(availableNow=True) if available_now else writer


def transaction_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw transaction files in ``source_dir`` as a stream, with the declared schema."""
    return (
        spark.readStream.schema(TRANSACTIONS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def start_transaction_ingest(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = False,
) -> StreamingQuery:
    """Store every arriving transaction id once; rows without an id are not stored.

    With ``available_now`` the query ingests the files present now and
    stops, so a scheduled run picks up where the previous one ended.
    """
    _prefer_rocksdb(spark)
    stream = transaction_stream(spark, source_dir, max_files_per_trigger)
    unique = stream.where(F.col("transaction_id").isNotNull()).dropDuplicates(["transaction_id"])
    writer = unique.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _trigger(writer, available_now).start(table_dir)


def start_transaction_ingest_into_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = False,
) -> StreamingQuery:
    """Store every arriving transaction id once in the warehouse's raw fact table, keeping no state.

    Each micro-batch is added with the incremental-load rule: ids already
    stored are skipped (the stored table is the memory of seen ids), and
    of several new versions of an id the least is kept.  A replayed batch
    finds its rows stored and adds nothing.  The cost per batch is a scan
    of the stored id column instead of a state store that grows with the ids.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.where(F.col("transaction_id").isNotNull())
        if warehouse.exists(RAW, FACT_TABLE):
            load_incremental(warehouse, FACT_TABLE, keyed)
        else:
            load_create(warehouse, FACT_TABLE, one_row_per_id(keyed))

    writer = (
        transaction_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(add)
    )
    return _trigger(writer, available_now).start()


def daily_revenue_updates(stream: DataFrame) -> DataFrame:
    """Per-day staged row counts and revenue of a raw transaction stream."""
    return stg_transactions(stream).groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"), exact_sum("revenue_ngn").alias("revenue")
    )


def start_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    table: str = "daily_revenue",
    max_files_per_trigger: int = 1,
    available_now: bool = False,
) -> StreamingQuery:
    """Maintain the daily revenue table in ``warehouse`` while transactions stream in."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        if warehouse.exists("stream", table):
            kept = warehouse.read("stream", table).join(
                batch.select(F.col("transaction_date").alias("__d")),
                F.col("transaction_date").eqNullSafe(F.col("__d")),
                "left_anti",
            )
            warehouse.replace("stream", table, reliable_checkpoint(kept.unionByName(batch)))
        else:
            warehouse.create("stream", table, batch)

    updates = daily_revenue_updates(transaction_stream(spark, source_dir, max_files_per_trigger))
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(merge)
    return _trigger(writer, available_now).start()


def start_updates_merge(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = False,
) -> StreamingQuery:
    """Merge each micro-batch of a later transactions sheet into the stored fact table."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(warehouse, FACT_TABLE, batch)

    writer = (
        transaction_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
    )
    return _trigger(writer, available_now).start()


def windowed_region_revenue(stream: DataFrame, distributors_raw: DataFrame, lateness: str = "2 days", window: str = "1 hour") -> DataFrame:
    """Hourly revenue per distributor region; rows older than the watermark, or without a time, are dropped."""
    regions = stg_distributors(distributors_raw).select(F.col("distributor_id").alias("__d_id"), "region")
    # A row without a time belongs to no hour (and would never leave the state).
    staged = stream.where(F.col("transaction_id").isNotNull() & F.col("transaction_date").isNotNull()).select(
        F.col("transaction_id"),
        F.col("transaction_date").cast("timestamp").alias("event_time"),
        F.coalesce(F.col("distributor_id"), F.lit("UNKNOWN")).alias("distributor_id"),
        F.coalesce(F.col("revenue_ngn"), F.lit(0.0)).try_cast("decimal(18,2)").alias("revenue_ngn"),
    )
    joined = staged.join(regions, F.col("distributor_id") == F.col("__d_id"), "left")
    return (
        joined.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window).alias("w"), "region")
        .agg(F.count(F.lit(1)).alias("transactions"), exact_sum("revenue_ngn").alias("revenue"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "region",
            "transactions",
            "revenue",
        )
    )


def start_windowed_region_revenue(
    spark: SparkSession,
    source_dir: str,
    distributors_raw: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    lateness: str = "2 days",
    max_files_per_trigger: int = 1,
    available_now: bool = False,
) -> StreamingQuery:
    """Write closed hourly windows per region to a Parquet table as the watermark passes them."""
    result = windowed_region_revenue(transaction_stream(spark, source_dir, max_files_per_trigger), distributors_raw, lateness)
    writer = result.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _trigger(writer, available_now).start(table_dir)


def run_until_idle(query: StreamingQuery) -> None:
    """Process every file available now, then stop the query (its checkpoint stays)."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def stored_transactions(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(RAW, FACT_TABLE)
