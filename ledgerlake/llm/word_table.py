"""A worker's memory of what each distinct word of its texts encodes to."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from ledgerlake.llm.words import TextSlice

Encoder = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def joined(starts: np.ndarray, counts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[start : start + count]`` for all pairs, end to end, and the bounds of each."""
    bounds = np.concatenate([[0], np.cumsum(counts)])
    return values[np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])], bounds


class WordTable:
    """Values of distinct words, found by hash.

    ``encode`` turns new words into the number of values of each and all values
    in one array.  The table starts afresh at ``limit`` words, so its memory is
    bounded; common words soon return.
    """

    def __init__(self, encode: Encoder, limit: int = 400_000):
        self.encode = encode
        self.limit = limit
        self._reset()

    def _reset(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.rows = np.zeros(0, np.int32)
        self.starts = np.zeros(0, np.int64)
        self.counts = np.zeros(0, np.int32)
        self.values = None

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        counts, values = self.encode(words)
        counts, values = counts.astype(np.int32), values.astype(np.int32)
        rows = len(self.starts) + np.arange(len(words), dtype=np.int32)
        used = 0 if self.values is None else len(self.values)
        self.starts = np.concatenate([self.starts, used + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.values = values if self.values is None else np.concatenate([self.values, values])
        order = np.argsort(known := np.concatenate([self.hashes, hashes]), kind="stable")
        self.hashes, self.rows = known[order], np.concatenate([self.rows, rows])[order]

    def find(self, part: TextSlice, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The table's row for each word of ``part``."""
        distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(distinct) > self.limit:
            self._reset()
        place = np.searchsorted(self.hashes, distinct)
        known = place < len(self.hashes)
        known[known] = self.hashes[place[known]] == distinct[known]
        if not known.all():
            text, new = part.data.tobytes(), at[~known]
            spans = zip(starts[new].tolist(), ends[new].tolist(), strict=True)
            self._learn(distinct[~known], [text[a:b] for a, b in spans])
            place = np.searchsorted(self.hashes, distinct)
        return self.rows[place][which]

    def spell(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of all ``rows`` in one array, and where each row's begin (with the end)."""
        values = np.zeros(0, np.int32) if self.values is None else self.values
        return joined(self.starts[rows], self.counts[rows], values)
