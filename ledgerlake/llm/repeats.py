"""Remove passages that repeat, found by recompression.

Rounds of renaming turn a text's words into ever longer symbols: a run of equal
symbols gets a name, then pairs do whose halves fall on different sides.  Names
are hashes, so all tasks give equal strings equal names without asking.  With
each symbol goes the stretch of words that decided it.  A window that holds
this stretch holds the symbol, in whatever text it stands, so equal windows
agree on the least of their symbols: their anchor.

Neighbouring windows with one anchor form a run.  Spark brings together the runs
whose anchors were decided by the same words.  Runs that are equal as a whole
repeat the first of them, which settles the inside of long passages.  Only
where runs differ around the same anchor, at the ends of a passage, are single
windows compared, and only for those runs is the text read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import find_words, mix, sequence_hashes, text_slices, word_hashes

WINDOW_WORDS = 20
ROUNDS = 2
_U = np.uint64
_NONE = _U(0xFFFFFFFFFFFFFFFF)
_OTHER = _U(0xA0761D6478BD642F)
_FAR = 1 << 40


def rename(names: np.ndarray, text: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name of each symbol after some rounds, and the words [from, to) that decided it.

    What the end of a text decided has no bound, as other texts go on there.
    """
    low = np.arange(len(names))
    high = low + 1

    def beside(low: np.ndarray, high: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the deciding words of the symbol before begin, and those of the next end."""
        same = text[1:] == text[:-1]
        before, after = np.full(len(low), -_FAR), np.full(len(low), _FAR)
        before[1:][same], after[:-1][same] = low[:-1][same], high[1:][same]
        return before, after

    for turn in range(rounds):
        before, after = beside(low, high, text)
        first = np.ones(len(names), bool)
        first[1:] = (names[1:] != names[:-1]) | (text[1:] != text[:-1])
        heads = np.flatnonzero(first)
        lengths = np.diff(np.append(heads, len(names)))
        low, high, text = before[heads], after[heads + lengths - 1], text[heads]
        names = np.where(lengths > 1, mix(names[heads] * _U(31) + lengths.astype(_U)), names[heads])

        opens = mix(names + _U(turn + 1)) & _U(1) == 0
        merged = np.zeros(len(names), bool)
        merged[:-1] = opens[:-1] & ~opens[1:] & (text[1:] == text[:-1])
        second = np.zeros(len(names), bool)
        second[1:] = merged[:-1]
        before, after = beside(low, high, text)
        single = ~merged & ~second
        low, high = np.where(single & ~opens, before, low), np.where(merged | (single & opens), after, high)
        names = np.where(merged, mix(names * _U(31) + np.roll(names, -1)), names)
        low, high, text, names = (x[~second] for x in (low, high, text, names))
    return names, low, high


def anchored_runs(values: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: first word, number of windows, and two hashes.

    ``values`` has the words of several texts, which begin at ``first`` (with
    the end).  One hash is that of the words that decided the anchor, the other
    that of all words of the run.  A window without a symbol of its own is a run
    by itself.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    names, low, high = rename(values, text, ROUNDS)
    fitting = high - low <= width
    names, low, high = names[fitting], low[fitting], high[fitting]
    counts = low - high + width + 1
    symbol = np.repeat(np.arange(len(names)), counts)
    start = low[symbol] - (np.arange(len(symbol)) - np.repeat(np.cumsum(counts) - counts, counts))
    inside = start >= 0
    symbol, start = symbol[inside], start[inside]
    least = np.full(len(values), _NONE)
    np.minimum.at(least, start, names[symbol])
    best = least[start] == names[symbol]
    anchor = len(names) + np.arange(len(values))
    anchor[start[best][::-1]] = symbol[best][::-1]

    windows = np.arange(len(values))
    windows = windows[windows + width <= first[1:][text]]
    if not len(windows):
        return (windows,) * 4
    opens = np.ones(len(windows), bool)
    opens[1:] = (anchor[windows[1:]] != anchor[windows[:-1]]) | (text[windows[1:]] != text[windows[:-1]])
    heads = np.flatnonzero(opens)
    begins, sizes = windows[heads], np.diff(np.append(heads, len(windows)))
    decided_from, decided_to = (np.append(x, np.zeros(len(values), np.int64)) for x in (low, high))
    alone = anchor[begins] >= len(names)
    decided_from = np.where(alone, begins, decided_from[anchor[begins]])
    decided_to = np.where(alone, begins + width, decided_to[anchor[begins]])
    whole = sequence_hashes(mix(values ^ _OTHER), begins, begins + sizes - 1 + width)
    return begins, sizes, sequence_hashes(values, decided_from, decided_to), whole


def _runs(documents: DataFrame, width: int) -> DataFrame:
    """anchor, whole, doc_id, start and count of the runs of all texts."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column("doc_id"))
            for part in text_slices(batch.column("text")):
                words = find_words(part)
                starts, counts, anchors, wholes = anchored_runs(word_hashes(part, words, lower_case=False), words.first, width)
                text = np.searchsorted(words.first, starts, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchors.view(np.int64)),
                        pa.array(wholes.view(np.int64)),
                        pa.array(ids[part.first + text]),
                        pa.array((starts - words.first[text]).astype(np.int32)),
                        pa.array(counts.astype(np.int32)),
                    ],
                    ["anchor", "whole", "doc_id", "start", "count"],
                )

    return documents.mapInArrow(convert, "anchor bigint, whole bigint, doc_id bigint, start int, count int")


def _windows(documents: DataFrame, width: int) -> DataFrame:
    """Two hashes, doc_id and start of the windows of ``documents`` (doc_id, text, runs) that lie in the given runs."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs = np.asarray(batch.column("doc_id")), batch.column("runs")
            for part in text_slices(batch.column("text")):
                words = find_words(part)
                values = word_hashes(part, words, lower_case=False)
                lists = runs.slice(part.first, len(part))
                text = np.repeat(np.arange(len(part)), np.diff(np.asarray(lists.offsets)))
                begin, count = (np.asarray(lists.flatten().field(c)).astype(np.int64) for c in ("start", "count"))
                # Rows that share an id may have texts of unlike lengths.
                begin = np.repeat(begin, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                text = np.repeat(text, count)
                fits = begin + width <= words.counts[text]
                begin, text = begin[fits], text[fits]
                at = begin + words.first[text]
                hashes = [sequence_hashes(v, at, at + width).view(np.int64) for v in (values, mix(values ^ _OTHER))]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, hashes), pa.array(ids[part.first + text]), pa.array(begin.astype(np.int32))],
                    ["window", "other", "doc_id", "start"],
                )

    return documents.mapInArrow(convert, "window bigint, other bigint, doc_id bigint, start int")


def _repeated_spans(documents: DataFrame, width: int) -> DataFrame:
    """doc_id, start and count of windows that have an equal one before them."""
    place = F.struct("doc_id", "start")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    equal, near = Window.partitionBy("anchor", "whole"), Window.partitionBy("anchor")
    runs = (
        _runs(documents, width)
        .repartition(parts, "anchor")
        .select(
            "doc_id",
            "start",
            "count",
            (place > F.min(place).over(equal)).alias("is_later"),
            (F.min("whole").over(near) != F.max("whole").over(near)).alias("has_others"),
        )
        .filter("is_later OR has_others")
    )
    runs = stored(runs, "repeated-runs")
    edges = runs.filter("NOT is_later").groupBy("doc_id").agg(F.collect_set(F.struct("start", "count")).alias("runs"))
    windows = _windows(documents.join(edges, "doc_id"), width)
    first = F.min(place).over(Window.partitionBy("window", "other"))
    later = windows.select("doc_id", "start", F.lit(1).alias("count"), (place > first).alias("is_later"))
    return runs.filter("is_later").select("doc_id", "start", "count").unionByName(later.filter("is_later").drop("is_later"))


def remove_repeats(documents: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``documents`` (doc_id, text) the words that an earlier text already has.

    A word goes if some window of ``width`` consecutive words that holds it also
    starts earlier: in a smaller doc_id, or before it in the same document.
    Words are compared as they are, and windows are judged on the input.

    Returns doc_id, text (the kept words, joined by a space), n_words and
    n_removed, one row per input row.  A NULL text has no words.  Rows that
    share an id are taken as one document: a repeated row is no copy of itself,
    and what goes in one goes in all.  A NULL id comes before all others.
    Other columns of ``documents`` are ignored.
    """
    unnamed = -(1 << 63)
    columns = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(unnamed)).alias("doc_id"), "text")
    spans = _repeated_spans(columns, width).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("spans").to_pylist()
            for part in text_slices(batch.column("text")):
                words = find_words(part)
                texts, removed = [], []
                for i in range(len(part)):
                    first, end = words.first[i], words.first[i + 1]
                    edge = np.zeros(end - first + width + 1, np.int64)
                    for span in spans[part.first + i] or ():
                        if span["start"] + width <= end - first:
                            edge[span["start"]] += 1
                            edge[min(span["start"] + span["count"] - 1 + width, end - first)] -= 1
                    kept = np.flatnonzero(np.cumsum(edge[: end - first]) == 0) + first
                    data = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes()
                    a, b = words.starts[kept] - part.offsets[i], words.ends[kept] - part.offsets[i]
                    texts.append(b" ".join([data[x:y] for x, y in zip(a.tolist(), b.tolist(), strict=True)]))
                    removed.append(end - first - len(kept))
                rows = slice(part.first, part.first + len(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(words.counts), pa.array(removed, pa.int64())],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    joined = columns.join(spans, "doc_id", "left")
    result = joined.mapInArrow(convert, "doc_id bigint, text string, n_words bigint, n_removed bigint")
    return result.withColumn("doc_id", F.when(F.col("doc_id") != unnamed, F.col("doc_id")))
