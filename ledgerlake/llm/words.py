"""Words and word sequences of many texts at once, as 64-bit hashes.

A word is a run of bytes other than space and the controls from tab to carriage
return.  Texts are taken from Arrow columns in slices of about a megabyte, so a
Python task needs little memory whatever the size of its batches.  Within a
slice, prefix sums of a polynomial give the hash of every word without a loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SEPARATORS = (0x20, *range(0x09, 0x0E))

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (a bijection)."""
    x = values.astype(_U, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


# Values of all bytes at the first places of a word; further ones are worked out when needed.
_PLACES = 64
_PLACED = mix(np.arange(1, 256 * _PLACES + 1, dtype=_U))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count - 1), kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        factors = np.full(max(count, SLICE_BYTES + 1), base, _U)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:count]


def sequence_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal contents get equal hashes."""
    sums = np.zeros(len(values) + 1, _U)
    np.cumsum(values * _powers_of(_BASE, len(values)), out=sums[1:])
    spans = (sums[ends] - sums[starts]) * _powers_of(_BASE_INVERSE, len(values) + 1)[starts]
    return mix(spans + (ends - starts).astype(_U))


@dataclass
class TextSlice:
    """Some consecutive texts of a column: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes; NULL counts as empty.

    A text is never cut: one longer than the limit makes a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextSlice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """Words of a slice: byte spans, and the index of each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_each(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def find_words(part: TextSlice, is_word: np.ndarray = _IS_WORD) -> Words:
    """The runs of bytes that ``is_word`` allows, text by text."""
    inside = is_word[part.data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = part.offsets[(part.offsets > 0) & (part.offsets < len(part.data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, part.offsets))


def detach_stops(part: TextSlice, words: Words) -> Words:
    """Make a full stop or comma after a letter a word of its own, which leaves fewer distinct words."""
    last = words.ends - 1
    cut = np.isin(part.data[last], (0x2C, 0x2E)) & (words.ends - words.starts > 1)
    cut[cut] = np.isin(part.data[last[cut] - 1] | 32, np.arange(97, 123))
    starts = np.insert(words.starts, np.flatnonzero(cut) + 1, last[cut])
    ends = np.insert(words.ends, np.flatnonzero(cut), last[cut])
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


def word_hashes(part: TextSlice, words: Words, lower_case: bool) -> np.ndarray:
    """One hash per word; with ``lower_case``, A-Z count as a-z.

    It is a sum with a value of its own for each byte at each place.  Unlike a
    polynomial, which some long patterned words would get the same value from,
    it confuses two words only by chance, about once in 2^64 pairs.
    """
    if not len(words.starts):
        return np.zeros(0, _U)
    data = _LOWER[part.data] if lower_case else part.data
    lengths = words.ends - words.starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    code = (place << 8) + data[place + np.repeat(words.starts, lengths)]
    far = np.flatnonzero(place >= _PLACES)
    values = _PLACED[np.minimum(code, len(_PLACED) - 1)]
    values[far] = mix(code[far].astype(_U) + _U(1))
    return np.add.reduceat(values, first)


def word_ids(part: TextSlice, words: Words) -> np.ndarray:
    """A number from 0 for each word of the slice; equal words share it."""
    return np.unique(word_hashes(part, words, lower_case=False), return_inverse=True)[1]
