"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest.  New documents are reduced
to one row per digest, joined to the index by a sort-merge anti-join that only
shuffles the new side, and the digests not yet known are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import ascii_lower, join_groups, stored


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the document that stays.

    ``table`` names it in the session's catalogue.  A new index is created at
    ``location`` (the warehouse folder when None) with ``buckets`` buckets, which
    default to the session's shuffle partitions; an existing one keeps its own.
    """

    def __init__(self, spark: SparkSession, table: str, location: str | None = None, buckets: int | None = None):
        self.spark = spark
        self.table = table
        if not spark.catalog.tableExists(table):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            writer = spark.createDataFrame([], "digest binary, keep_id bigint").write
            writer = writer.bucketBy(buckets, "digest").sortBy("digest")
            (writer.option("path", location) if location else writer).saveAsTable(table)

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, documents: DataFrame) -> DataFrame:
        """Index ``documents`` (doc_id, text) and return what becomes of each row.

        Texts are equal when they are identical after lower-casing A-Z; NULL
        counts as empty.  A text already indexed belongs to the document that
        the index names; of equal new texts, the largest doc_id stays.  Adding
        the same documents again gives the same result and indexes nothing.

        Returns doc_id, keep_id, group_size (rows of ``documents`` with this
        text), kept and text_sha256, one row per input row.  Rows repeated with
        one id share their fate.  A NULL id stays only where no other row has the text.
        Other columns of ``documents`` are ignored.
        """
        text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
        digests = stored(documents.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest")), "digests")
        groups = stored(
            digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
            "digest-groups",
        )
        unknown = groups.join(self.read().hint("merge"), "digest", "left_anti")
        unknown.select("digest", "keep_id").write.insertInto(self.table)
        settled = stored(groups.drop("keep_id").join(self.read().hint("merge"), "digest"), "digest-keepers")
        return join_groups(digests, settled, "digest", "group_size", digests.count()).select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
