"""Find stretches of text that repeat the same few words over and over.

A run of period q and at least four times that length holds a place of every
grid of step 3q from which the text goes on alike q words later.  So it is
enough to ask, for each period, at the places of its grid, how far the text is
alike forwards and backwards: a harmonic sum of questions in all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common_extensions import CommonExtensions
from ledgerlake.llm.words import find_words, text_slices, word_ids

REPEATS = 4
LEAST_WORDS = 6
# Grid places looked at together.
_BLOCK = 1 << 20


def _grid(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to ask about, for texts whose words begin at ``first`` (with the end)."""
    counts = np.diff(first) // REPEATS
    text = np.repeat(np.arange(len(counts)), counts)
    period = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + 1
    step = (REPEATS - 1) * period
    places = (first[text + 1] - first[text] - period - 1) // step + 1
    done = np.cumsum(places)
    at = 0
    while at < len(places):
        end = max(int(np.searchsorted(done, (done[at - 1] if at else 0) + _BLOCK, side="right")), at + 1)
        n = places[at:end]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(first[text[at:end]], n) + number * np.repeat(step[at:end], n), np.repeat(period[at:end], n)
        at = end


def find_runs(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """start, end and period of all runs, as rows in order.

    ``values`` numbers the words of several texts, which begin at ``first``
    (with the end).  A run is as long as its smallest period lets it be.
    """
    # A value of its own after each text keeps runs inside it.
    texts = len(first) - 1
    breaks = values.max(initial=-1) + 1 + np.arange(texts)
    apart = np.insert(values, first[1:], breaks)
    bounds = first + np.arange(texts + 1)
    found, forwards, backwards = [], None, None
    for place, period in _grid(first):
        place = place + np.searchsorted(first, place, side="right") - 1
        alike = apart[place] == apart[place + period]
        place, period = place[alike], period[alike]
        if not len(place):
            continue
        if forwards is None:
            forwards, backwards = CommonExtensions(apart), CommonExtensions(apart[::-1])
        after = forwards.query(place, place + period)
        last = len(apart) - 1
        before = backwards.query(last - place, last - place - period) - 1
        long = after + before + period >= np.maximum(LEAST_WORDS, REPEATS * period)
        found.append(np.stack([place - before, place + period + after, period], axis=1)[long])
    if not found:
        return np.zeros((0, 3), np.int64)
    runs = np.unique(np.concatenate(found), axis=0)
    # Of periods that give the same stretch, the smallest counts and stands first.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    runs[:, :2] -= (np.searchsorted(bounds, runs[:, 0], side="right") - 1)[:, None]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Find the runs of each text of ``documents`` (doc_id, text), and keep one period of each.

    Words are compared as they are.  A run is a stretch of words with a smallest
    period q, at least four times as long as q and six words long, that cannot
    be extended.  Returns doc_id, n_words, runs (start, length and period in
    words, by start and then period) and text: the words left when each run
    keeps its first q words, joined by a space.  There is one row per input row;
    a NULL or empty text has no words and no runs.  Other columns of
    ``documents`` are ignored.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = find_words(part)
                start, end, period = find_runs(word_ids(part, words), words.first).T
                edges = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, end, -1)
                kept = np.cumsum(edges[:-1]) == 0
                text, texts = part.data.tobytes(), []
                spans = [text[a:b] for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist(), strict=True)]
                bounds = np.concatenate([[0], np.cumsum(kept)])[words.first].tolist()
                texts = [b" ".join(spans[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                offsets = np.searchsorted(start, words.first)
                begins = start - words.first[np.searchsorted(words.first, start, side="right") - 1]
                fields = [pa.array(x.astype(np.int64)) for x in (begins, end - start, period)]
                runs = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.StructArray.from_arrays(fields, fields=list(run)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(part.first, len(part)), pa.array(words.counts), runs, pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "text"],
                )

    columns = documents.select(F.col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"
    return columns.mapInArrow(convert, schema)
