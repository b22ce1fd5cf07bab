"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles.  A document's sketch is its ``k`` least
hashes, so two similar documents keep nearly the same values.  Inverted lists
over runs of three values that follow each other in a sketch bring similar
documents together, a sketch of the union estimates their similarity, and the
full shingle sets decide.

Similar documents share far more than one run, so each document skips the lists
of its commonest runs: those of passages that many documents quote.

Documents with the same shingle set form one class and are compared once.  In
a list, all classes are first compared with two of them: the one that meets
most others, and a random one.  That joins a group of near copies with a few
comparisons for each member.  Only classes of one list that this leaves in
different components are then compared with each other, so no link is lost.
Long lists do that by matrix products over their shingles, which put out similar
pairs only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.storage import join_groups, stored
from ledgerlake.llm.words import find_words, mix, sequence_hashes, text_slices, word_hashes

SHINGLE_WORDS = 5
SKETCH_SIZE = 64
RUN = 3
SPARED = 8
LONG_LIST = 40
BLOCK_SHINGLES = 2_000_000
TILE_ROWS, TILE_COLUMNS = 512, 1 << 13
CENTRES = 8
ESTIMATE_SLACK = 0.3


def shingle_sets(column: pa.ChunkedArray | pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has one shingle, all its words; one
    without words has none.
    """
    for part in text_slices(column):
        words = find_words(part)
        values = word_hashes(part, words, lower_case=True)
        starts = np.arange(max(len(values) - width + 1, 0))
        shingles = sequence_hashes(values, starts, starts + width)
        for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if end - first >= width:
                yield np.unique(shingles[first : end - width + 1])
            elif end > first:
                yield sequence_hashes(values[first:end], np.array([0]), np.array([end - first]))
            else:
                yield shingles[:0]


def _set_key(hashes: np.ndarray) -> bytes | None:
    """128 bits that only equal sets share."""
    if not len(hashes):
        return None
    other = mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    return hashes.sum(dtype=np.uint64).tobytes() + other.sum(dtype=np.uint64).tobytes()


def _hash_lists(lists: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
    values = np.concatenate([*lists, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _hashed(documents: DataFrame, width: int, keep: int | None) -> DataFrame:
    """doc_id, set_key, n_shingles and the ``keep`` least hashes (None: all)."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                sets = list(shingle_sets(rows.column("text"), width))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array([_set_key(x) for x in sets], pa.binary()),
                        pa.array([len(x) for x in sets], pa.int64()),
                        _hash_lists([x[:keep] for x in sets]),
                    ],
                    ["doc_id", "set_key", "n_shingles", "hashes"],
                )

    columns = documents.select(F.col("doc_id").cast("bigint"), "text")
    return columns.mapInArrow(convert, "doc_id bigint, set_key binary, n_shingles bigint, hashes array<bigint>")


def _runs(hashes: Column) -> Column:
    """A hash for each run of neighbouring values; the last are followed by the first."""
    around = F.concat(hashes, F.slice(hashes, 1, RUN - 1))
    return F.transform(F.sequence(F.lit(1), F.size(hashes)), lambda i: F.xxhash64(F.slice(around, i, RUN)))


def _side(table: DataFrame, name: str, **columns: str) -> DataFrame:
    """``set_key`` as ``name``, and other columns as ``<new name>_<name>``."""
    return table.select(F.col("set_key").alias(name), *[F.col(c).alias(f"{k}_{name}") for k, c in columns.items()])


def _confirmed(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that are similar, first by sketch and then by full set."""
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH_SIZE)
    common = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    likely = (
        pairs.join(_side(classes, "a", sketch="hashes"), "a")
        .join(_side(classes, "b", sketch="hashes"), "b")
        .filter(common >= (percent / 100 - ESTIMATE_SLACK) * F.size(union))
        .select("a", "b")
    )
    likely = likely.join(_side(sets, "a", set="hashes"), "a").join(_side(sets, "b", set="hashes"), "b")
    both = F.size(F.array_intersect("set_a", "set_b"))
    return likely.filter(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def _across(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one list that lie in different components and may be similar by their sizes."""
    columns = {"run": "run", "c": "component", "n": "n_shingles"}
    joined = F.expr(
        f"run_a = run_b and a > b and c_a != c_b and 100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    )
    return _side(lists, "a", **columns).join(_side(lists, "b", **columns), joined).select("a", "b").distinct()


def _common_shingles(rows: list[np.ndarray], shingles: list[np.ndarray], counts: list[int], distinct: int) -> np.ndarray:
    """How many shingles each set of one tile has in common with each of another."""
    present = [np.zeros(distinct, bool) for _ in shingles]
    for found, values in zip(present, shingles, strict=True):
        found[values] = True
    shared = present[0] & present[1]
    column, width = np.cumsum(shared) - 1, int(shared.sum())
    both = np.zeros(counts, np.int64)
    for at in range(0, width, TILE_COLUMNS):
        sides = []
        for row, values, count in zip(rows, shingles, counts, strict=True):
            place = column[values] - at
            here = shared[values] & (place >= 0) & (place < TILE_COLUMNS)
            side = np.zeros((count, min(TILE_COLUMNS, width - at)), np.float32)
            side[row[here], place[here]] = 1
            sides.append(side)
        both += (sides[0] @ sides[1].T).astype(np.int64)
    return both


def similar_sets(hashes: pa.ListArray, components: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all pairs of sets that are similar and lie in different components."""
    sizes = np.diff(np.asarray(hashes.offsets))
    values, shingles = np.unique(np.asarray(hashes.flatten()), return_inverse=True)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    while True:
        # Only shingles met in several components count; in a large group of near
        # copies, each changed in its own places, this leaves out many sets.
        low, high = np.full(len(values), len(sizes)), np.full(len(values), -1)
        np.minimum.at(low, shingles, components[rows])
        np.maximum.at(high, shingles, components[rows])
        met = low[shingles] < high[shingles]
        possible = 100 * np.bincount(rows[met], minlength=len(sizes)) >= percent * sizes
        kept = met & possible[rows]
        if kept.all():
            break
        rows, shingles = rows[kept], shingles[kept]
    if not len(rows):
        return rows, rows
    # Similar sets often have the same least shingle; side by side, they leave other tiles little in common.
    heads = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    members = rows[heads][np.argsort(np.minimum.reduceat(shingles, heads), kind="stable")]
    place = np.zeros(len(sizes), np.int64)
    place[members] = np.arange(len(members))
    order = np.argsort(place[rows], kind="stable")
    rows, shingles = place[rows][order], shingles[order]
    starts = np.arange(0, len(members), TILE_ROWS)
    bounds = np.append(np.searchsorted(rows, starts), len(rows))
    tiles = [
        (members[at : at + TILE_ROWS], rows[a:b] - at, shingles[a:b])
        for at, a, b in zip(starts, bounds[:-1], bounds[1:], strict=True)
    ]
    found = []
    for i, (left, *one) in enumerate(tiles):
        for j, (right, *other) in enumerate(tiles[i:], i):
            both = _common_shingles(*zip(one, other, strict=True), [len(left), len(right)], len(values))
            similar = 100 * both >= percent * (sizes[left][:, None] + sizes[right] - both)
            a, b = np.nonzero(similar & (components[left][:, None] != components[right]))
            once = (a < b) | (i < j)
            found.append((left[a[once]], right[b[once]]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _similar_across(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of one list that are similar and lie in different components.

    Lists with many shingles are dealt into blocks, and each two blocks are
    compared by themselves, so no task holds more than two.
    """

    def link(table: pa.Table) -> pa.Table:
        keys = table.column("set_key").combine_chunks()
        components = np.asarray(table.column("component").combine_chunks().dictionary_encode().indices)
        a, b = similar_sets(pa.concat_arrays(table.column("hashes").chunks), components, percent)
        return pa.table([keys.take(pa.array(a)), keys.take(pa.array(b))], ["a", "b"])

    blocks = lists.groupBy("run").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    own = F.pmod(F.xxhash64("set_key"), "blocks")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: (other != own) | (F.col("blocks") == 1))
    meetings = F.transform(others, lambda other: F.struct(F.least(own, other), F.greatest(own, other)))
    dealt = lists.join(blocks, "run").select("run", "set_key", "component", F.explode(meetings).alias("meeting"))
    dealt = dealt.join(sets, "set_key").select("run", "meeting", "set_key", "component", "hashes")
    return dealt.groupBy("run", "meeting").applyInArrow(link, "a binary, b binary").distinct()


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (node, component) after further links between their components."""
    for side in ("a", "b"):
        own = groups.select(F.col("node").alias(side), F.col("component").alias("own"))
        links = links.join(own, side, "left").withColumn(side, F.coalesce("own", side)).drop("own")
    merged = stored(connected_components(links, "a", "b"), "merged-components")
    renamed = merged.select(F.col("node").alias("component"), F.col("component").alias("new"))
    groups = groups.join(renamed, "component", "left").select("node", F.coalesce("new", "component").alias("component"))
    return groups.unionByName(merged.join(groups, "node", "left_anti"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, similarity: float = 0.8) -> DataFrame:
    """Group ``documents`` (doc_id, text) whose word shingles have this Jaccard similarity.

    Words are lower-cased (A-Z only).  A document with fewer words than a
    shingle has one shingle, its whole text; a text that is NULL or has no word
    has none and is like no other.  Returns one row per input row: doc_id,
    n_shingles, component_id (the least doc_id that links lead to, its own
    included) and kept (whether that is its own).  Rows repeated with one id are
    judged by their own text.  A NULL id never names a component while the
    component has another id.  Other columns of ``documents`` are ignored.
    """
    percent = round(100 * similarity)
    sketches = stored(_hashed(documents, shingle_words, SKETCH_SIZE), "sketches")
    classes = stored(
        sketches.filter("set_key is not null")
        .groupBy("set_key")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("hashes").alias("hashes"),
        ),
        "shingle-classes",
    )
    postings = classes.filter(f"n_shingles >= {RUN}").select(
        "set_key", "n_shingles", F.explode(F.array_distinct(_runs(F.col("hashes")))).alias("run")
    )
    repeated = postings.groupBy("run").agg(F.count("*").alias("length")).filter("length > 1")
    lists = postings.join(repeated, "run")
    commonest_first = Window.partitionBy("set_key").orderBy(F.desc("length"), "run")
    lists = lists.withColumn("place", F.row_number().over(commonest_first)).filter(
        F.col("place") > F.floor(F.least("n_shingles", F.lit(SKETCH_SIZE)) / SPARED)
    )
    lists = stored(lists.drop("place"), "inverted-lists")

    wanted = classes.join(lists.select("set_key").distinct(), "set_key", "left_semi").select(
        F.col("first_id").alias("doc_id"), F.col("set_key").alias("wanted")
    )
    columns = documents.select(F.col("doc_id").cast("bigint"), "text")
    # Texts without an id can't be looked up; all of theirs are taken.
    texts = columns.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").unionByName(columns.filter("doc_id IS NULL"))
    sets = stored(
        _hashed(texts, shingle_words, None).select("set_key", "hashes").dropDuplicates(["set_key"]), "shingle-sets"
    )

    met = lists.groupBy("set_key").agg(F.sum("length").alias("met"))
    central, random = F.struct("met", "set_key"), F.struct(F.xxhash64(F.pmod("run", F.lit(CENTRES)), "set_key"), "set_key")
    centres = (
        lists.join(met, "set_key")
        .groupBy("run")
        .agg(F.array(F.max(central)["set_key"], F.max(random)["set_key"]).alias("centres"))
        .select("run", F.explode(F.array_distinct("centres")).alias("centre"))
    )
    spokes = (
        lists.join(centres, "run")
        .filter("set_key != centre")
        .select(F.greatest("set_key", "centre").alias("a"), F.least("set_key", "centre").alias("b"))
        .distinct()
    )
    links = stored(_confirmed(spokes, classes, sets, percent), "similar-pairs")
    groups = connected_components(links, "a", "b")

    apart = stored(
        lists.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
            "component", F.coalesce("component", "set_key")
        ),
        "lists-by-component",
    )
    mixed = apart.groupBy("run").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    apart = apart.join(mixed.select("run"), "run", "left_semi")
    short = _across(apart.filter(F.col("length") <= LONG_LIST), percent).join(spokes, ["a", "b"], "left_anti")
    long = apart.filter(F.col("length") > LONG_LIST)
    further = stored(_confirmed(short, classes, sets, percent), "similar-pairs").unionByName(
        stored(_similar_across(long, sets, percent), "similar-pairs")
    )
    groups = _merged(groups, further)

    named = classes.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", "copies", "first_id", F.coalesce("component", "set_key").alias("component")
    )
    named = stored(named, "classes-by-component")
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("members"))
    least = stored(least, "components")
    named = stored(
        join_groups(named, least, "component", "members", named.count()).select("set_key", "copies", "component_id"),
        "class-names",
    )
    with_words = join_groups(sketches.filter("set_key is not null"), named, "set_key", "copies", sketches.count())
    columns = ["doc_id", "n_shingles", "component_id"]
    wordless = sketches.filter("set_key is null").withColumn("component_id", F.col("doc_id"))
    return (
        with_words.select(columns)
        .unionByName(wordless.select(columns))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
