"""Context-tree weighting over the bytes of running text.

A text is spelled as its words, each closed by a space, and an end sign.  Every
byte is eight binary decisions.  At each, all contexts of the last 0 to
``DEPTH`` bytes have a Krichevsky-Trofimov estimate, and the tree's weights mix
them by how well each depth codes the training text.

Every context of the training text is kept, so the tree grows with the corpus.
It lies in a table: contexts that share their last three bytes form a branch,
and a task weighs whole branches.  Only the top, contexts of up to two bytes,
is weighed in one place, from sums over the branches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import TextSlice, Words, find_words, mix, text_slices, word_hashes
from ledgerlake.session import shuffles_removed

DEPTH = 6
TOP_DEPTH = 2
CHUNK_BYTES = 3 << 23
BRANCH_GROUPS = 8
FREQUENT_SHARE = 1 / 2_000_000
SPACE, END = 0x20, 0x00
_U = np.uint64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def context_grams(part: TextSlice, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each spelled byte, the last ``DEPTH`` bytes (latest first) and the byte, as one code.

    Also where each text's codes begin, with the end.  Before a text there are only spaces.
    """
    lengths, of_word = words.ends - words.starts, words.text_of_each()
    sizes = np.bincount(of_word, lengths + 1, len(part)).astype(np.int64) + 1
    ends = np.cumsum(sizes + DEPTH)
    spelled = np.full(ends[-1], SPACE, np.uint8)
    spelled[ends - 1] = END
    shifts = np.arange(len(lengths)) + of_word * (DEPTH + 1) + DEPTH - words.starts + np.cumsum(lengths) - lengths
    source = np.repeat(words.starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    spelled[source + np.repeat(shifts, lengths)] = _LOWER[part.data[source]]
    data = spelled.astype(_U)
    codes = np.zeros(len(data) - DEPTH, _U)
    for back in range(1, DEPTH + 1):
        codes = (codes << _U(8)) | data[DEPTH - back : len(data) - back]
    codes = (codes << _U(8)) | data[DEPTH:]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    return codes[np.arange(bounds[-1]) + np.repeat(np.arange(len(part)) * DEPTH, sizes)], bounds


def count_words(documents: DataFrame) -> DataFrame:
    """word (lower-case bytes), hash and times of all words in ``documents`` (text)."""

    def count(part: TextSlice) -> pa.RecordBatch:
        words = find_words(part)
        hashes, at, times = np.unique(word_hashes(part, words, lower_case=True), return_index=True, return_counts=True)
        text = _LOWER[part.data].tobytes()
        spans = zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([text[a:b] for a, b in spans], pa.binary()), pa.array(hashes.view(np.int64)), pa.array(times)],
            ["word", "hash", "times"],
        )

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Each slice is counted in a call of its own, so nothing of it is held while the next one is.
            yield from map(count, text_slices(batch.column("text"), 1 << 23))
            pa.default_memory_pool().release_unused()

    found = documents.select("text").mapInArrow(convert, "word binary, hash bigint, times bigint")
    return found.groupBy("hash").agg(F.first("word").alias("word"), F.sum("times").alias("times"))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shifted, below = x + 6, sum(np.log(x + k) for k in range(6))
    series = (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi)
    return series + 1 / (12 * shifted) - 1 / (360 * shifted**3) - below


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Krichevsky-Trofimov: log probability of all decisions so far, and the chance that the next is one."""
    log = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
    return log, (ones + 0.5) / (zeros + ones + 1)


def _sums(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``codes`` in order, with the sum of their ``times``; quick for parts that are in order already."""
    if not len(codes):
        return codes, times
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    heads = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    return codes[heads], np.add.reduceat(times[order], heads)


def _add(found: list[tuple[np.ndarray, np.ndarray]], codes: np.ndarray, times: np.ndarray) -> None:
    """Put counts on the pile ``found``, whose parts shrink by half at least, so it is never much larger than its sum."""
    found.append((codes, times))
    while len(found) > 1 and len(found[-2][0]) < 2 * len(found[-1][0]):
        found[-2:] = [_sums(*(np.concatenate(x) for x in zip(*found[-2:], strict=True)))]


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compresses well for sorted values."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    rows = (np.frombuffer(x.as_buffer(), np.uint8).reshape(size, -1) for x in column)
    return [np.ascontiguousarray(x.T).view(kind).ravel() for x in rows]


def _chunks(documents: DataFrame, groups: int) -> DataFrame:
    """``documents`` (doc_id, held_out, text) in chunks, and the distinct grams of each chunk.

    A row has either a text, or a group of branches with the chunk's grams in
    it and their times in texts that are not held out.
    """
    schema = "chunk bigint, doc_id bigint, held_out boolean, text string, branches int, codes binary, times binary"
    names = [column.split()[0] for column in schema.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.int32(), pa.binary(), pa.binary()]

    def rows(count: int, **columns: pa.Array) -> pa.RecordBatch:
        arrays = [columns[n].cast(k) if n in columns else pa.nulls(count, k) for n, k in zip(names, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names)

    def grams(chunk: int, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        codes, times = _sums(*(np.concatenate(x) for x in zip(*found, strict=True)))
        group = (mix(codes >> _U(8 * (DEPTH - TOP_DEPTH))) % _U(groups)).astype(np.int32)
        order = np.argsort(group, kind="stable")
        present, first = np.unique(group[order], return_index=True)
        parts = [[_packed(x) for x in np.split(values[order], first[1:])] for values in (codes, times)]
        packed = {"codes": pa.array(parts[0], pa.binary()), "times": pa.array(parts[1], pa.binary())}
        return rows(len(present), chunk=pa.array(np.full(len(present), chunk)), branches=pa.array(present), **packed)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size, found = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            held_out = np.asarray(batch.column("held_out").cast(pa.int8())).astype(bool)
            for part in text_slices(batch.column("text")):
                codes, bounds = context_grams(part, find_words(part))
                hidden = np.repeat(held_out[part.first : part.first + len(part)], np.diff(bounds))
                _add(found, *np.unique(codes[~hidden], return_counts=True))
                unseen = np.unique(codes[hidden])
                _add(found, unseen, np.zeros(len(unseen), np.int64))
                texts = batch.slice(part.first, len(part))
                columns = {n: texts.column(n) for n in ("doc_id", "held_out", "text")}
                yield rows(len(part), chunk=pa.array(np.full(len(part), chunk)), **columns)
                size += len(codes)
                if size >= CHUNK_BYTES:
                    yield grams(chunk, found)
                    chunk, size, found = chunk + 1, 0, []
                    pa.default_memory_pool().release_unused()
        if found:
            yield grams(chunk, found)

    return documents.mapInArrow(convert, schema)


Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def spell_decisions(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight decisions of each code: nodes (context, then the bits so far after a one) and the bits taken.

    The nodes of one bit are in order if the codes are.
    """
    context, byte = codes & ~_U(255), codes & _U(255)
    nodes = np.stack([context | _U(1 << bit) | (byte >> _U(8 - bit)) for bit in range(8)])
    return nodes, np.stack([(byte >> _U(7 - bit)) & _U(1) for bit in range(8)]).astype(bool)


def climb(
    nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, depths: int
) -> tuple[tuple[np.ndarray, ...], list[Level]]:
    """Weigh distinct ``nodes`` and those of shorter contexts above them, for some depths.

    ``below`` has the log weights of longer contexts.  Returns nodes, zeros,
    ones and log weights for the next depth up, and what ``descend`` needs.
    """
    levels = []
    for _ in range(depths):
        log_here, chance = _estimate(zeros, ones)
        log = log_here if below is None else np.logaddexp(log_here, below) - np.log(2)
        stay = np.exp(log_here - np.log(2) - log)
        # The context's oldest byte stands just before the bits.
        nodes, parent = np.unique((nodes >> _U(16) << _U(8)) | (nodes & _U(255)), return_inverse=True)
        levels.append((parent, stay, chance, zeros + ones > 0))
        zeros, ones, below = (np.bincount(parent, x, len(nodes)) for x in (zeros, ones, log))
    return (nodes, zeros, ones, below), levels


def descend(levels: list[Level], mixed: np.ndarray, left: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Mix the estimates from short contexts to long ones.

    ``mixed`` is the chance of a one so far, ``left`` the weight of longer
    contexts, and ``last`` the estimate of the longest context met in training.
    That one also stands for longer contexts that were not met.
    """
    for parent, stay, chance, met in reversed(levels):
        mixed, left, last = mixed[parent], left[parent], last[parent]
        stay = np.where(met, stay, 0)
        mixed, left, last = mixed + left * stay * chance, left * (1 - stay), np.where(met, chance, last)
    return mixed, left, last


def _weigh_branches(codes: np.ndarray, times: np.ndarray) -> tuple[tuple[np.ndarray, ...], list[Level], np.ndarray, np.ndarray]:
    spelled, bits = spell_decisions(codes)
    new = np.ones(spelled.shape, bool)
    new[:, 1:] = spelled[:, 1:] != spelled[:, :-1]
    nodes, which = spelled[new], np.cumsum(new).reshape(bits.shape) - 1
    zeros, ones = (np.bincount(which.ravel(), (times * taken).ravel(), len(nodes)) for taken in (~bits, bits))
    return *climb(nodes, zeros, ones, None, DEPTH - TOP_DEPTH), which, bits


def score_grams(grams: DataFrame) -> DataFrame:
    """chunk, codes and scores (log10 probability of each code's byte after its context).

    ``grams`` has chunk, branches, codes and times; the tree is fitted to all times.
    """

    def merged(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        codes = _unpacked(table.column("codes"), _U)
        return codes, *_sums(np.concatenate(codes), np.concatenate(_unpacked(table.column("times"), np.int64)))

    def summarise(table: pa.Table) -> pa.Table:
        (nodes, *sums), *_ = _weigh_branches(*merged(table)[1:])
        return pa.table([pa.array(nodes.view(np.int64)), *map(pa.array, sums)], ["node", "zeros", "ones", "below"])

    sums = grams.groupBy("branches").applyInArrow(summarise, "node bigint, zeros double, ones double, below double")
    top = sums.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")])
    with shuffles_removed(grams.sparkSession):
        top = top.toArrow().sort_by("node")
    known, zeros, ones, below = (np.asarray(top.column(c)) for c in ("node", "zeros", "ones", "below"))
    (roots, *_), levels = climb(known.view(_U), zeros, ones, below, TOP_DEPTH + 1)
    start = descend(levels, np.zeros(len(roots)), np.ones(len(roots)), np.full(len(roots), 0.5))

    def score(table: pa.Table) -> pa.Table:
        each, codes, times = merged(table)
        (nodes, *_), levels, which, bits = _weigh_branches(codes, times)
        place = np.searchsorted(known, nodes.view(np.int64))
        mixed, left, last = descend(levels, *(x[place] for x in start))
        one = (mixed + left * last)[which]
        scores = np.log10(np.where(bits, one, 1 - one)).sum(axis=0).astype(np.float32)
        packed = [_packed(scores[np.searchsorted(codes, x)]) for x in each]
        return pa.table([table.column("chunk"), table.column("codes"), pa.array(packed, pa.binary())], ["chunk", "codes", "scores"])

    return grams.groupBy("branches").applyInArrow(score, "chunk bigint, codes binary, scores binary")


def score_documents(documents: DataFrame, held_out: Column) -> DataFrame:
    """Score ``documents`` (doc_id, text) by a model of those that ``held_out`` does not mark.

    Words are lower-cased (A-Z only); each text also has an end, which counts as
    a token.  Returns doc_id, held_out, n_tokens, n_known (tokens met in
    training), train_tokens, base_score (log10 probability by single words with
    one added to each count, unseen words taken together as one more), score (by the context tree) and bits_per_byte,
    one row per input row.  A NULL text counts as empty, and a NULL id as held
    out.  Other columns of ``documents`` are ignored.
    """
    columns = documents.select(F.col("doc_id").cast("bigint"), F.coalesce(held_out, F.lit(True)).alias("held_out"), "text")
    training = columns.filter("not held_out")
    counts = stored(count_words(training), "word-counts")
    texts = training.count()
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    total, distinct = n_words + texts, n_distinct + (texts > 0)
    is_frequent = F.col("times") >= FREQUENT_SHARE * total
    # Words with at least this share of all tokens: no more than its inverse.
    frequent = counts.filter(is_frequent).select("hash", "times").toArrow().sort_by("hash")
    known = np.asarray(frequent.column("hash"), np.int64)
    known_logs = np.log10(np.asarray(frequent.column("times"), float) + 1)
    end_log = float(np.log10(texts + 1))

    def score(documents: pa.Table, grams: pa.Table) -> pa.Table:
        codes = np.concatenate(_unpacked(grams.column("codes"), _U))
        order = np.argsort(codes, kind="stable")
        codes, chances = codes[order], np.concatenate(_unpacked(grams.column("scores"), np.float32))[order]
        del grams, order
        found = []
        for part in text_slices(documents.column("text")):
            words = find_words(part)
            spelled, bounds = context_grams(part, words)
            order = np.argsort(spelled)
            each = np.empty(len(spelled))
            each[order] = chances[np.searchsorted(codes, spelled[order])]
            scores = np.add.reduceat(each, bounds[:-1])
            signed = word_hashes(part, words, lower_case=True).view(np.int64)
            place = np.minimum(np.searchsorted(known, signed), max(len(known) - 1, 0))
            met = known[place] == signed if len(known) else np.zeros(len(signed), bool)
            logs = np.where(met, known_logs[place] if len(known) else 0.0, 0.0)
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (logs, met)]
            logs, n_met = (x[words.first[1:]] - x[words.first[:-1]] for x in sums)
            rare_before = (words.first - sums[1][words.first]).astype(np.int32)
            rows = documents.slice(part.first, len(part)).combine_chunks()
            found.append(
                pa.table(
                    [
                        rows.column("doc_id"),
                        rows.column("held_out"),
                        pa.array(words.counts + 1),
                        pa.array(n_met.astype(np.int64) + (texts > 0)),
                        pa.array(logs + end_log),
                        pa.array(scores),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(pa.array(rare_before), pa.array(signed[~met])),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "logs", "score", "n_bytes", "rare"],
                )
            )
        # What other groups left unused would add up in a worker that lives on.
        pa.default_memory_pool().release_unused()
        return pa.concat_tables(found)

    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, logs double, score double, n_bytes bigint"
    groups = BRANCH_GROUPS * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # All texts and all grams lie here while both are shuffled, so their size counts.
    chunks = stored(_chunks(columns, groups), "text-chunks", compression="zstd")
    grams = score_grams(chunks.filter("branches is not null").select("chunk", "branches", "codes", "times"))
    spelled = chunks.filter("branches is null").select("chunk", "doc_id", "held_out", "text")
    scored = spelled.groupBy("chunk").cogroup(grams.groupBy("chunk")).applyInArrow(score, f"{schema}, rare array<bigint>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (
        scored.select("row", F.explode("rare").alias("hash"))
        .join(counts.filter(~is_frequent).select("hash", "times"), "hash")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("times") + 1)).alias("rare_logs"))
    )
    nothing = F.lit(0)
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", nothing)).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (
            F.col("logs") + F.coalesce("rare_logs", nothing) - F.col("n_tokens") * float(np.log10(total + distinct + 1))
        ).alias("base_score"),
        "score",
        (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )
