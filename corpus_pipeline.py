"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir) and
returns a table that the next one reads: the documents it keeps, with their
columns, and from the last stage the token pieces with their place in training
sequences.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import quality, queries, secret_scan
from ledgerlake.llm.exact_dedup import DigestIndex
from ledgerlake.llm.near_dedup import near_duplicates
from ledgerlake.llm.storage import scratch_path, stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely good than poor or toxic."""
    model = queries.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.select_documents(docs, model, queries.GOOD)


def _kept(docs: DataFrame, group: str, best: Callable[[Column], Column], compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row of ``docs`` of each ``group`` that ``compare`` finds: the one with the ``best`` id.

    Ids may be missing or repeated, so rows are compared under numbers of their own.
    """
    row = "row_key"
    while row in docs.columns:
        row += "_"
    keyed = stored(docs.withColumn(row, F.monotonically_increasing_id()), "keyed-documents")
    groups = compare(keyed.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), group)
    kept = keyed.select(row, "doc_id").join(groups, row).groupBy(group).agg(best(F.col(row))[row].alias(row))
    return keyed.join(kept, row, "left_semi").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text: that with the largest id, or one without an id if there is no other."""
    path = scratch_path(spark, "digest-index")
    index = DigestIndex(spark, path.rpartition("/")[2].replace("-", "_"), path)
    return _kept(docs, "keep_id", lambda row: F.max(F.struct("doc_id", row)), index.add)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the least id, or one without an id if there is no other."""
    without_id = F.col("doc_id").isNull().alias("without_id")
    return _kept(docs, "component_id", lambda row: F.min(F.struct(without_id, "doc_id", row)), near_duplicates)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by their kind; every document stays."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place their pieces in training sequences."""
    return queries.place_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is stored for the next."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
