"""Approximate nearest neighbours on shifted space-filling curves.

Each of several Hilbert curves orders all vectors by a projection of their own
to a few dimensions, shifted on the grid.  Spark range-partitions and numbers
each order, blocks of equal size are cut from it, and a query is compared with
the blocks around its own place on every curve.  The best of all curves are
merged.  How far a query looks is a share of all rows, so recall holds as the
table grows, while a task never holds more than a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.hilbert import hilbert_keys
from ledgerlake.llm.storage import stored
from ledgerlake.operators.ordering import running_totals

CURVES = 16
DIMENSIONS = 6
BITS = 8
BLOCK_ROWS = 1024
WINDOW_SHARE = 0.02
SLACK = 16


def _curve_keys(vectors: np.ndarray, curve: int) -> np.ndarray:
    """Places of unit vectors on one curve; its projection and shift follow from its number."""
    random = np.random.default_rng(curve)
    size = vectors.shape[1]
    axes = np.linalg.qr(random.normal(size=(size, min(DIMENSIONS, size))))[0]
    spread = np.clip(vectors @ axes * math.sqrt(size) / 8 + 0.5, 0, 1)
    shifted = (spread + random.random(axes.shape[1])) / 2
    return hilbert_keys(np.minimum((shifted * (1 << BITS)).astype(np.int64), (1 << BITS) - 1), BITS)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(values.flatten(), float).reshape(len(values), -1)


def _best(queries: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """The ``count`` nearest ``rows`` of each query, by cosine and then by id."""
    query_ids, ids = np.asarray(queries["vec_id"]), np.asarray(rows["vec_id"])
    if not len(query_ids) or not len(ids):
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    a, b = _matrix(queries["vector"]), _matrix(rows["vector"])
    norms_a, norms_b = np.sqrt((a * a).sum(axis=1)), np.sqrt((b * b).sum(axis=1))
    rough = a @ (b / norms_b[:, None]).T
    rough[query_ids[:, None] == ids] = -np.inf
    near = np.argpartition(-rough, min(count + SLACK, len(ids)) - 1, axis=1)[:, : count + SLACK]
    # The product's last digits depend on a row's place; equal vectors must score equally.
    scores = (a[:, None] * b[near]).sum(axis=2) / (norms_a[:, None] * norms_b[near])
    scores[np.take_along_axis(rough, near, axis=1) == -np.inf] = -np.inf
    order = np.lexsort((ids[near], -scores), axis=1)[:, :count]
    scores, found = np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids[near], order, axis=1)
    real = scores > -np.inf
    return pa.table({"query_id": np.repeat(query_ids, real.sum(axis=1)), "vec_id": found[real], "score": scores[real]})


def nearest(embeddings: DataFrame, is_query: Column, count: int = 5) -> DataFrame:
    """The ``count`` nearest rows of each query among ``embeddings`` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id and score (cosine in double
    precision), nearest first and ties by id; rows with the query's own id do
    not count.  Vectors that are NULL, zero, or hold a NULL or non-finite part
    take no part.  Only vectors of equal length are compared.  Other columns of
    ``embeddings`` are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.select(F.col("vec_id").cast("bigint"), vector.alias("vector"), is_query.alias("is_query"))
    vectors = vectors.filter(sound & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    vectors = stored(vectors.dropDuplicates(["vec_id"]), "vectors")
    # Of equal vectors, only those with the least ids can be among the nearest.
    copies = Window.partitionBy(F.xxhash64("vector"), F.element_at("vector", 1)).orderBy("vec_id")
    first = vectors.select("vec_id", F.row_number().over(copies).alias("copy")).filter(F.col("copy") <= count + 1)
    vectors = vectors.join(first, "vec_id", "left").filter("is_query or copy is not null")
    vectors = stored(vectors.withColumn("is_row", F.col("copy").isNotNull()).drop("copy"), "distinct-vectors")

    def on_curves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector"))
            for size in sizes.unique():
                part = batch.filter(pc.equal(sizes, size))
                matrix = _matrix(part.column("vector"))
                matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
                for curve in range(CURVES):
                    same = [pa.array([x] * len(matrix), pa.int32()) for x in (size.as_py(), curve)]
                    yield pa.RecordBatch.from_arrays(
                        [part.column("vec_id"), *same, pa.array(_curve_keys(matrix, curve))], ["vec_id", "size", "curve", "key"]
                    )

    keys = vectors.select("vec_id", "vector").mapInArrow(on_curves, "vec_id bigint, size int, curve int, key bigint")
    placed = running_totals(keys, [F.col("key"), F.col("vec_id")], group=["size", "curve"])
    placed = placed.select("vec_id", "size", "curve", F.floor(F.col("position") / BLOCK_ROWS).alias("block")).join(vectors, "vec_id")
    reach = math.ceil(WINDOW_SHARE * vectors.count() / BLOCK_ROWS)
    around = F.explode(F.sequence(F.col("block") - reach, F.col("block") + reach))
    columns = ["size", "curve", "block", "vec_id", "vector", "asks"]
    queries = placed.filter("is_query").withColumn("block", around).withColumn("asks", F.lit(True))
    rows = placed.filter("is_row").withColumn("asks", F.lit(False))

    def compare(block: pa.Table) -> pa.Table:
        return _best(block.filter(block["asks"]), block.filter(pc.invert(block["asks"])), count)

    together = queries.select(columns).unionByName(rows.select(columns)).groupBy("size", "curve", "block")
    found = together.applyInArrow(compare, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")
