"""Load policies for workbook sheets into raw tables.

* create: the first load of a sheet creates its table; creating an existing
  table is refused.
* skip existing: a dimension or target table that exists is never reloaded.
* append: every incoming fact row is appended, duplicates included (the
  load mode as originally coded).
* incremental: only fact rows not stored already are appended, so a re-run
  adds nothing.
* upsert: incoming rows take the place of stored rows with the same transaction id.
* quarantine: rows that fail validation go to a quarantine table with a reason.

The row-selection steps are pure DataFrame functions; the policies wrap them
with the warehouse's atomic commits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.quality import quarantine_reasons
from ledgerlake.operators.staging import stg_date, stg_distributors, stg_products, stg_salespersons
from ledgerlake.plans.warehouse import LOADS, Warehouse, scratch_folder
from ledgerlake.schemas import FACT_TABLE, RAW_SCHEMAS, schema_for
from ledgerlake.session import reliable_checkpoint

RAW = "raw"
KEY = "transaction_id"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast a sheet to its declared schema; a missing column is an error.

    A sheet without a declared schema is kept as read.
    """
    if table not in RAW_SCHEMAS:
        return df
    schema = schema_for(table)
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"sheet {table} lacks declared columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _null_safe_equal_all(left_cols: list[Column], right_cols: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [lc.eqNullSafe(rc) for lc, rc in zip(left_cols, right_cols)])


def _one_row_per_key(df: DataFrame, key: str, greatest: bool) -> DataFrame:
    """Collapse rows sharing ``key`` to the least or greatest by the other columns in order, NULL lowest.

    A struct compares field by field with NULL lowest; ``min``/``max`` over it
    is an ordinary aggregation with partial combining.
    """
    others = [c for c in df.columns if c != key]
    pick = F.max if greatest else F.min
    chosen = df.groupBy(key).agg(pick(F.struct(*others)).alias("__row"))
    return chosen.select(key, *[F.col(f"__row.{c}").alias(c) for c in others]).select(*df.columns)


def one_row_per_id(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows with a key, one per key: the least version by the other columns in order."""
    return _one_row_per_key(df.where(F.col(key).isNotNull()), key, greatest=False)


def incremental_rows(stored: DataFrame, incoming: DataFrame, key: str = KEY) -> DataFrame:
    """Incoming rows that an incremental load appends.

    Keyed rows: the least version per id, and only for ids not stored.
    NULL-key rows: distinct rows that equal no stored row in all columns.
    """
    columns = incoming.columns
    keyed = _one_row_per_key(incoming.where(F.col(key).isNotNull()), key, greatest=False)
    # Which incoming ids are stored already; few incoming ids are broadcast, so
    # the stored id column is then scanned without a shuffle.
    incoming_keys = keyed.select(F.col(key).alias("__incoming_key"))
    already_stored = (
        stored.where(F.col(key).isNotNull())
        .select(F.col(key).alias("__stored_key"))
        .join(incoming_keys, F.col("__stored_key") == F.col("__incoming_key"), "left_semi")
        .distinct()
    )
    new_keyed = keyed.join(already_stored, F.col(key) == F.col("__stored_key"), "left_anti")

    unkeyed = incoming.where(F.col(key).isNull()).distinct()
    stored_unkeyed = stored.where(F.col(key).isNull()).select(*[F.col(c).alias(f"__s_{c}") for c in columns])
    new_unkeyed = unkeyed.join(
        stored_unkeyed,
        _null_safe_equal_all([F.col(c) for c in columns], [F.col(f"__s_{c}") for c in columns]),
        "left_anti",
    )
    return new_keyed.unionByName(new_unkeyed)


def upsert_rows(stored: DataFrame, incoming: DataFrame, key: str = KEY) -> DataFrame:
    """Stored rows merged with incoming ones: one row per non-NULL id, incoming versions win.

    Both sides are tagged and unioned, and one aggregation per id keeps the
    greatest (tag, row) pair, so an id present in the incoming sheet takes
    its greatest incoming version, otherwise its greatest stored version.
    """
    others = [c for c in stored.columns if c != key]
    tagged = stored.where(F.col(key).isNotNull()).withColumn("__tag", F.lit(0)).unionByName(
        incoming.where(F.col(key).isNotNull()).withColumn("__tag", F.lit(1))
    )
    chosen = tagged.groupBy(key).agg(F.max(F.struct("__tag", *others)).alias("__row"))
    return chosen.select(key, *[F.col(f"__row.{c}").alias(c) for c in others])


# --- policies over a warehouse ------------------------------------------------


def load_create(warehouse: Warehouse, table: str, sheet: DataFrame) -> None:
    """Create a raw table from its sheet; refused if it exists.

    Rows are written as they are read.  Only a fact sheet that comes in fewer
    parts than there are cores is dealt out first, as later jobs read in
    parallel what is stored in parallel.
    """
    rows, is_fact = conform(sheet, table), table == FACT_TABLE
    cores = warehouse.spark.sparkContext.defaultParallelism
    if is_fact and rows.rdd.getNumPartitions() < cores:
        rows = rows.repartition(cores)
    warehouse.create(RAW, table, rows, key=KEY if is_fact else None)


def load_skip_existing(warehouse: Warehouse, table: str, sheet: DataFrame) -> bool:
    """Create the table only when it does not exist; returns whether it was loaded."""
    if warehouse.exists(RAW, table):
        return False
    load_create(warehouse, table, sheet)
    return True


def load_append(warehouse: Warehouse, table: str, sheet: DataFrame) -> None:
    """Append every incoming row, duplicates included."""
    warehouse.append(RAW, table, conform(sheet, table))


def load_incremental(warehouse: Warehouse, table: str, sheet: DataFrame, key: str = KEY) -> DataFrame:
    """Append only rows not stored already; returns the rows that were added.

    The new rows are checkpointed before they are written, so the rows
    appended and the rows reported are the same even if the stored table
    changes or an executor is lost in between.
    """
    stored = warehouse.read(RAW, table)
    added = reliable_checkpoint(incremental_rows(stored, conform(sheet, table), key))
    if not added.isEmpty():
        warehouse.append(RAW, table, added)
    return added


def upsert(warehouse: Warehouse, table: str, sheet: DataFrame, key: str = KEY) -> DataFrame:
    """Merge a later sheet into the stored table by ``key``, without rewriting it.

    Only the incoming rows are written, one per id; they supersede the stored
    rows with their ids.  The merged table has one row per id and none without
    an id, so a table that may hold ids repeatedly first has those looked up,
    by id alone, and one version of each is written along.
    """
    incoming = conform(sheet, table)
    stored = warehouse.read(RAW, table)
    repeated = stored.limit(0)
    if not warehouse.live_commits(RAW, table)[-1].unique:
        ids = stored.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__id")).count().where("count > 1")
        # Once they are stored, Spark sees how few they are and needn't shuffle the table to look them up.
        path = scratch_folder(warehouse.spark, "repeated-ids")
        ids.select("__id").write.parquet(path)
        ids = warehouse.spark.read.parquet(path)
        repeated = stored.join(ids, F.col(key) == F.col("__id"), "left_semi")
    warehouse.merge(RAW, table, upsert_rows(repeated, incoming, key))
    return warehouse.read(RAW, table)


def load_sheet(warehouse: Warehouse, table: str, sheet: DataFrame, incremental: bool = True) -> str:
    """Apply the workbook load policy to one sheet and say what was done.

    A missing table is created; an existing fact table receives new rows
    (incremental) or all rows (append); any other existing table is skipped.
    """
    if not warehouse.exists(RAW, table):
        load_create(warehouse, table, sheet)
        return "created"
    if table == FACT_TABLE:
        if incremental:
            load_incremental(warehouse, table, sheet)
            return "appended new rows"
        load_append(warehouse, table, sheet)
        return "appended all rows"
    return "skipped"


def sheet_digest(sheet: DataFrame) -> str:
    """A text that tells sheets with different rows apart, whatever the order of their rows."""
    row = F.xxhash64(*sheet.columns).cast("decimal(38,0)")
    count, total = sheet.agg(F.count(F.lit(1)), F.sum(row)).first()
    return f"{count}:{total}"


def load_with_quarantine(
    warehouse: Warehouse,
    sheet: DataFrame,
    calendar_raw: DataFrame,
    products_raw: DataFrame,
    distributors_raw: DataFrame,
    salespersons_raw: DataFrame,
    table: str = FACT_TABLE,
    quarantine_table: str = "transactions_quarantine",
) -> dict[str, int]:
    """Validate raw transactions, load the good rows and quarantine the rest with a reason.

    Every row lands in exactly one of the two tables.  The classified rows
    are checkpointed once so both writes see the same classification.  Each
    write notes the digest of the sheet, and a table that has noted it is left
    as it is: a load that stopped between the two writes can be started again,
    and a sheet that was loaded in full adds nothing.
    """
    classified = reliable_checkpoint(quarantine_reasons(
        conform(sheet, table),
        stg_date(calendar_raw),
        stg_products(products_raw),
        stg_distributors(distributors_raw),
        stg_salespersons(salespersons_raw),
    ))
    good = classified.where(F.col("reason").isNull()).drop("reason")
    bad = classified.where(F.col("reason").isNotNull())
    load = sheet_digest(classified.drop("reason"))
    for name, rows in ((table, good), (quarantine_table, bad)):
        if not warehouse.exists(RAW, name):
            warehouse.create(RAW, name, rows, notes={LOADS: [load]}, key=KEY)
        elif load not in warehouse.notes(RAW, name, LOADS):
            warehouse.append(RAW, name, rows, notes={LOADS: [load]})
    counts = classified.groupBy(F.col("reason").isNull().alias("loaded")).count().collect()
    by_kind = {bool(r["loaded"]): int(r["count"]) for r in counts}
    return {"loaded": by_kind.get(True, 0), "rejected": by_kind.get(False, 0)}


__all__ = [
    "conform",
    "incremental_rows",
    "one_row_per_id",
    "upsert_rows",
    "load_create",
    "load_skip_existing",
    "load_append",
    "load_incremental",
    "upsert",
    "load_sheet",
    "load_with_quarantine",
]
