"""Stored tables: plain Parquet folders in which each load counts whole or not at all.

A load writes one subfolder ``ledger_commit=<number>-<id>`` of its table.  It counts
once a line for it is in the table's ``_log``, which happens after Spark's job
has ended, so an interrupted load is ignored by readers and by later loads.  A
line may say that the load replaces earlier ones: a full rebuild replaces all,
merged small files replace those that they hold.

The subfolders make one partitioned table, so a reader scans all loads at once,
and the same rule can be written as SQL: views made that way find the loads of
whoever wrote them, each time they are read.

Rows merged by key are stored apart from the rows that they supersede.  Their
keys lie in ``_merged``, and readers leave out older rows with these keys.

Each table has one writer at a time; readers may run at any time.  Files are
listed through the Hadoop FileSystem of the session, so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.session import ensure_checkpoint_dir, partitions_side_by_side, small_sides_hashed

COMMIT = "ledger_commit"
FILE_BYTES = 256 << 20
# The note that names the sheets whose rows a commit holds.
LOADS = "loads"
# Folders written by this process: the only ones that it removes.
_written: set[str] = set()


class TableExistsError(RuntimeError):
    """Raised when a table that must be new already has a finished load."""


class TableMissingError(RuntimeError):
    """Raised when a table has no finished load."""


@dataclass(frozen=True)
class Commit:
    """One finished load.  Names sort by age."""

    name: str
    schema: dict
    # The loads whose rows it holds: its own, or those that it took over.
    holds: list[str]
    replaces: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    # The column by which rows can be merged, whether these rows supersede older ones,
    # and whether the table then has each key once.
    key: str | None = None
    merges: bool = False
    unique: bool = False
    notes: dict[str, list[str]] = field(default_factory=dict)


def scratch_folder(spark: SparkSession, purpose: str = "scratch") -> str:
    """A new, unique folder in the session's checkpoint folder, which all machines share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/ledgerlake-{purpose}/{uuid.uuid4().hex}"


class Warehouse:
    """Raw tables and marts under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._created: set[str] = set()

    # --- files ----------------------------------------------------------------

    def _path(self, path: str):
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path

    def _children(self, path: str) -> list[str]:
        files, folder = self._path(path)
        return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _folder(self, layer: str, name: str, commit: str) -> str:
        return f"{self.table_path(layer, name)}/{COMMIT}={commit}"

    def _read_line(self, path: str) -> dict:
        files, file = self._path(path)
        stream = files.open(file)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    # --- loads ----------------------------------------------------------------

    def commits(self, layer: str, name: str) -> list[Commit]:
        """All finished loads of a table, oldest first."""
        log = f"{self.table_path(layer, name)}/_log"
        return [Commit(**self._read_line(f"{log}/{line}")) for line in self._children(log) if line.endswith(".json")]

    def live_commits(self, layer: str, name: str) -> list[Commit]:
        """The loads that make up the table now."""
        commits = self.commits(layer, name)
        replaced = {old for c in commits for old in c.replaces}
        return [c for c in commits if c.name not in replaced]

    def exists(self, layer: str, name: str) -> bool:
        return bool(self._children(f"{self.table_path(layer, name)}/_log"))

    def tables(self, layer: str) -> list[str]:
        """Names of the tables of ``layer`` that have a finished load."""
        return [name for name in self._children(f"{self.root}/{layer}") if self.exists(layer, name)]

    def notes(self, layer: str, name: str, key: str) -> set[str]:
        """What the live loads of a table have noted under ``key``, such as the sheets that they hold."""
        return {note for c in self.live_commits(layer, name) for note in c.notes.get(key, [])}

    # --- reading --------------------------------------------------------------

    def read(self, layer: str, name: str, commits: list[Commit] | None = None) -> DataFrame:
        """All rows of a table, or those that some of its live loads wrote, as they are stored now."""
        live = self.live_commits(layer, name) if commits is None else commits
        if not live:
            raise TableMissingError(f"{layer}.{name} has no finished load")
        schema, table = T.StructType.fromJson(live[0].schema), self.table_path(layer, name)
        rows = (
            self.spark.read.schema(T.StructType([*schema.fields, T.StructField(COMMIT, T.StringType())]))
            .option("basePath", table)
            .parquet(*[self._folder(layer, name, c.name) for c in live])
        )
        merges = [f"{table}/_merged/since={c.name}" for c in live if c.merges]
        if merges:
            merged = self.spark.read.option("basePath", f"{table}/_merged").parquet(*merges)
            older = F.col(live[0].key).eqNullSafe(F.col("merged_key")) & (F.col(COMMIT) < F.col("since"))
            rows = rows.join(merged, older, "left_anti")
        return rows.select(*[f"`{c}`" for c in schema.fieldNames()])

    def live_sql(self, layer: str, name: str) -> str:
        """A query, in brackets, for the rows that the table has whenever it is evaluated."""
        live, table = self.live_commits(layer, name), self.table_path(layer, name)
        columns = ", ".join(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in T.StructType.fromJson(live[0].schema).fields
        )
        lines = f"SELECT from_json(value, 'name STRING, replaces ARRAY<STRING>') AS c FROM text.`{table}/_log`"
        names = f"(SELECT array_except(collect_list(c.name), flatten(collect_list(c.replaces))) FROM ({lines}))"
        rows = f"SELECT {columns} FROM parquet.`{table}` AS t"
        if live[0].key:
            merged = f"SELECT merged_key, since FROM parquet.`{table}/_merged` WHERE array_contains({names}, since)"
            rows += f" LEFT ANTI JOIN ({merged}) AS m ON t.`{live[0].key}` <=> m.merged_key AND t.{COMMIT} < m.since"
        return f"({rows} WHERE array_contains({names}, t.{COMMIT}))"

    def create_view(self, view: str, query: str) -> None:
        """A session view that is evaluated anew on each read."""
        self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{view}` AS {query}")

    def register_views(self, layers: tuple[str, ...] = ("raw", "mart")) -> list[str]:
        """Expose every table of ``layers`` as a live session view under its name."""
        found = [(layer, name) for layer in layers for name in self.tables(layer)]
        for layer, name in found:
            self.create_view(name, f"SELECT * FROM {self.live_sql(layer, name)}")
        return [name for _, name in found]

    # --- writing --------------------------------------------------------------

    def write_commit(self, layer: str, name: str, df: DataFrame, **about) -> Commit:
        """Write ``df`` as one load; readers see it when all its files are in place.

        ``about`` has fields of the ``Commit``.
        """
        table = self.table_path(layer, name)
        lines = self._children(f"{table}/_log")
        number = int(lines[-1].partition("-")[0]) + 1 if lines else 0
        label = f"{number:08d}-{uuid.uuid4().hex[:12]}"
        commit = Commit(**{"name": label, "schema": df.schema.jsonValue(), "holds": [label]} | about)
        path = self._folder(layer, name, label)
        self._created.add(path)
        _written.add(path)
        with partitions_side_by_side(df.sparkSession), small_sides_hashed(df.sparkSession):
            df.write.mode("append").partitionBy(*commit.partition_by).parquet(path)
        if commit.merges or (commit.key and not self._children(f"{table}/_merged")):
            # A first load supersedes nothing, but its views need the table of keys.
            keys = self.spark.read.schema(df.schema).parquet(path).select(F.col(commit.key).alias("merged_key"))
            no_key = keys.sparkSession.range(1).select(F.lit(None).cast(df.schema[commit.key].dataType).alias("merged_key"))
            keys = keys.unionByName(no_key).where(F.lit(commit.merges))
            keys.write.mode("append").parquet(f"{table}/_merged/since={label}")
        files, line = self._path(f"{table}/_log/{label}.json")
        stream = files.create(line, False)
        try:
            stream.write(bytearray(json.dumps(asdict(commit)).encode()))
        finally:
            stream.close()
        return commit

    def create(self, layer: str, name: str, df: DataFrame, **about) -> Commit:
        """First load of a table; refused when the table already has one."""
        if self.exists(layer, name):
            raise TableExistsError(f"{layer}.{name} already exists")
        return self.write_commit(layer, name, df, **about)

    def append(self, layer: str, name: str, df: DataFrame, **about) -> Commit:
        """Add rows to an existing table."""
        live = self.live_commits(layer, name)
        if not live:
            raise TableMissingError(f"{layer}.{name} has no finished load")
        return self.write_commit(layer, name, df, **{"partition_by": live[0].partition_by, "key": live[0].key} | about)

    def merge(self, layer: str, name: str, df: DataFrame, **about) -> Commit:
        """Add rows that take the place of all stored rows with their key, and of those without a key.

        Afterwards each key is there once if ``df`` has each key once, and all keys that were stored repeatedly.
        """
        return self.append(layer, name, df, **{"merges": True, "unique": True} | about)

    def replace(self, layer: str, name: str, df: DataFrame, **about) -> Commit:
        """Write a complete new version; readers switch to it once it is finished.

        Versions that this object wrote are then removed; ``remove_unread`` finds the others.
        """
        commit = self.write_commit(layer, name, df, replaces=[c.name for c in self.live_commits(layer, name)], **about)
        self.remove_unread(layer, name, self._created)
        return commit

    def publish(self, name: str, df: DataFrame, layer: str = "mart", **about) -> DataFrame:
        """Rebuild a model in full as a new version and expose it under its public name."""
        self.replace(layer, name, df, **about)
        published = self.read(layer, name)
        if self._size(layer, name, self.live_commits(layer, name)[0])[0]:
            self.create_view(name, f"SELECT * FROM {self.live_sql(layer, name)}")
        else:  # without a file there is nothing that a query could take the columns from
            published.createOrReplaceTempView(name)
        return published

    # --- maintenance ------------------------------------------------------------

    def _size(self, layer: str, name: str, commit: Commit) -> tuple[int, int, int]:
        """Data files, bytes and partition folders of a load."""
        files, folder = self._path(self._folder(layer, name, commit.name))
        found = files.getContentSummary(folder)
        return found.getFileCount() - 1, found.getLength(), max(found.getDirectoryCount() - 1, 1)

    def compact(self, layer: str, name: str, file_bytes: int = FILE_BYTES) -> bool:
        """Merge small files, so that their number follows the table's size and not its number of loads.

        Only loads with small files are rewritten, as one.  After merges by key
        the whole table is, which leaves out superseded rows for good.  The old
        files stay for readers that are under way, until ``remove_unread``.
        Returns whether there was anything to do.
        """
        live = self.live_commits(layer, name)
        sizes = {c.name: self._size(layer, name, c) for c in live}
        small = [c for c in live if sizes[c.name][0] * file_bytes > 2 * sizes[c.name][1]]
        if any(c.merges for c in live):
            small = live
        if not small:
            return False
        files, length, folders = (f(sizes[c.name][i] for c in small) for i, f in enumerate((sum, sum, max)))
        needed = max(math.ceil(length / file_bytes), 1)
        if files <= needed * folders and len(small) == 1:
            return False
        self.write_commit(
            layer,
            name,
            self.read(layer, name, small).coalesce(needed),
            replaces=[c.name for c in small],
            holds=[load for c in small for load in c.holds],
            partition_by=small[0].partition_by,
            key=small[0].key,
            unique=live[-1].unique,
            notes={key: sorted({x for c in small for x in c.notes.get(key, [])}) for c in small for key in c.notes},
        )
        return True

    def unread(self, layer: str, name: str) -> list[str]:
        """Folders of replaced versions and interrupted loads, which no reader needs."""
        live = {f"{COMMIT}={c.name}" for c in self.live_commits(layer, name)}
        table = self.table_path(layer, name)
        return [f"{table}/{child}" for child in self._children(table) if child.startswith(f"{COMMIT}=") and child not in live]

    def remove_unread(self, layer: str, name: str, written: set[str] = _written) -> list[str]:
        """Remove unread folders that this process has written; returns those that it leaves to their owner."""
        left = []
        for path in self.unread(layer, name):
            if path in written:
                files, folder = self._path(path)
                files.delete(folder, True)
            else:
                left.append(path)
        return left

    def maintain(self, layers: tuple[str, ...] = ("raw", "mart"), file_bytes: int = FILE_BYTES) -> list[str]:
        """Merge small files and remove unread versions of all tables; returns folders left to their owner."""
        tables = [(layer, name) for layer in layers for name in self.tables(layer)]
        for layer, name in tables:
            self.compact(layer, name, file_bytes)
        return [path for layer, name in tables for path in self.remove_unread(layer, name)]
