"""Language of texts by unigram pieces, with every segmentation counted.

Each language has a probability for every piece of a fixed public vocabulary.
The chance of a word is the sum over all ways to cut it into pieces, which a
forward pass gives; expectation-maximisation fits the probabilities, with a
backward pass for how often each piece is used.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.word_table import WordTable
from ledgerlake.llm.words import detach_stops, find_words, mix, sequence_hashes, text_slices, word_hashes

TRAINING_DOCUMENTS = 400
PASSES = 3
SHARES = 64
PART = 32
AT_ONCE = 20_000
LOW_BITS = np.uint64((1 << 18) - 1)
UNSEEN = 1e-7
UNDETERMINED = "und"


class Vocabulary:
    """Pieces by the hash of their characters."""

    def __init__(self, pieces: list[str]):
        characters, ends = _characters(pieces)
        hashes = sequence_hashes(characters, np.append(0, ends[:-1]), ends)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.low_bits = np.zeros(int(LOW_BITS) + 1, bool)
        self.low_bits[hashes & LOW_BITS] = True
        self.longest = max(map(len, pieces), default=0)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are pieces, and which pieces."""
        # Most strings are no piece; a small table of the lowest bits tells that of nearly all.
        at = np.flatnonzero(self.low_bits[hashes & LOW_BITS])
        if len(at):
            place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
            met = self.hashes[place] == hashes[at]
            at, place = at[met], place[met]
            return at, self.order[place]
        return at, at


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each character of all ``words``, and where each word ends."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return mix(codes.astype(np.uint64) + np.uint64(1)), np.cumsum([len(w) for w in words], dtype=np.int64)


class Lattice:
    """All ways to cut many words into pieces.

    Words are walked in parts of ``PART`` characters, the first parts of all
    words together.  A step holds the pieces of one length that end at one place
    of the parts with one number; a piece may begin in the part before.  Figures
    of a part are relative to the chance of getting to the end of the part
    before, so no word is too long for them.  A character without a piece of
    its own counts as the piece -1.
    """

    def __init__(self, words: list[str], vocabulary: Vocabulary):
        characters, ends = _characters(words)
        lengths = np.diff(ends, prepend=0)
        counts = -(-lengths // PART)
        self.word = np.repeat(np.arange(len(words)), counts)
        number = np.arange(len(self.word)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.sizes = np.minimum(lengths[self.word] - number * PART, PART)
        self.is_last = number == counts[self.word] - 1
        part = np.repeat(np.arange(len(self.word)), self.sizes)
        end = np.arange(len(part)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes) + 1
        end += number[part] * (PART + 1)
        room = np.repeat(ends, lengths) - np.arange(len(characters))
        found = []
        for length in range(1, max(min(vocabulary.longest, PART), 1) + 1):
            at = np.flatnonzero(room >= length)
            known, piece = vocabulary.find(sequence_hashes(characters, at, at + length))
            if length > 1:
                at = at[known]
            else:
                all_pieces = np.full(len(at), -1)
                all_pieces[known] = piece
                piece = all_pieces
            last = at + length - 1
            found.append((end[last] * (PART + 1) + length, part[last], piece))
        keys, parts, pieces = (np.concatenate(x) for x in zip(*found, strict=True))
        # Short keys sort much faster, and only very long words need others.
        order = np.argsort(keys.astype(np.uint16) if keys.max(initial=0) < 1 << 16 else keys, kind="stable")
        self.parts, self.pieces = parts[order], pieces[order]
        self.keys, first = np.unique(keys[order], return_index=True)
        self.bounds = np.append(first, len(order))

    def _steps(self, backward: bool = False) -> Iterator[tuple[int, int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Number, end and start of a step, its parts, the parts in which its pieces start, and the pieces."""
        for i in range(len(self.keys))[:: -1 if backward else 1]:
            place, length = divmod(int(self.keys[i]), PART + 1)
            number, end = divmod(place, PART + 1)
            part, piece = self.parts[self.bounds[i] : self.bounds[i + 1]], self.pieces[self.bounds[i] : self.bounds[i + 1]]
            if length > end:
                yield number, end, end - length + PART, part, part - 1, piece
            else:
                yield number, end, end - length, part, part, piece

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """For each place in a part: the chance of all ways to get there, for each column of ``chances``."""
        reached = np.zeros((PART + 1, len(self.sizes), chances.shape[1]))
        reached[0] = 1
        for _, end, start, part, source, piece in self._steps():
            ways = reached[start, source] * chances[piece]
            reached[end, part] += ways if source is part else ways / reached[PART, source]
        return reached

    def log_chances(self, chances: np.ndarray) -> np.ndarray:
        """The log probability of each word, for each column of ``chances``."""
        whole = np.log(np.maximum(self.forward(chances)[self.sizes, np.arange(len(self.sizes))], 1e-300))
        sums = np.zeros((self.word[-1] + 1 if len(self.word) else 0, chances.shape[1]))
        np.add.at(sums, self.word, whole)
        return sums

    def expected_uses(self, chances: np.ndarray, times: np.ndarray) -> np.ndarray:
        """How often each piece is used in words that occur ``times`` times."""
        last = np.flatnonzero(self.is_last)
        reached = self.forward(chances[:, None])[:, :, 0]
        ahead = np.zeros_like(reached)
        ahead[self.sizes[last], last] = times[self.word[last]] / reached[self.sizes[last], last]
        uses = np.zeros(len(chances))
        for number, end, start, part, source, piece in self._steps(backward=True):
            share = chances[piece] * ahead[end, part]
            if source is not part:
                share /= reached[PART, source]
            ahead[start, source] += share
            uses += np.bincount(piece % len(chances), reached[start, source] * share, len(chances))
            if number and end == 1 and source is part:
                # The step that ends a part's way back: its start is the end of the part before.
                ahead[PART, part - 1] += ahead[0, part] / reached[PART, part - 1]
        return uses


def fit_pieces(words: Counter, pieces: list[str], passes: int = PASSES) -> np.ndarray:
    """Piece probabilities for ``words`` with their counts; the last entry is for unknown characters."""
    vocabulary, texts = Vocabulary(pieces), list(words)
    lattices = [
        (Lattice(texts[i : i + AT_ONCE], vocabulary), np.array([words[w] for w in texts[i : i + AT_ONCE]], float))
        for i in range(0, len(texts), AT_ONCE)
    ]
    # Long pieces start out likelier than the characters that they consist of.
    chances = np.array([0.1 ** (1 / len(piece)) for piece in pieces] + [UNSEEN])
    chances /= chances.sum()
    for _ in range(passes):
        expected = 0.01 + sum(lattice.expected_uses(chances, times) for lattice, times in lattices)
        chances = expected / expected.sum()
    chances[-1] = 0
    return np.maximum(chances, UNSEEN)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, and for each the probability of every piece."""

    languages: list[str]
    pieces: list[str]
    chances: list[list[float]]


def train(documents: DataFrame, pieces: list[str], per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit ``documents`` (doc_id, text, lang) with at most ``per_language`` documents of each language.

    They are picked by a hash of their id.  Rows without text or lang are passed over.
    """
    usable = documents.select("doc_id", "text", "lang").filter("text != '' and lang is not null")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = usable.select("doc_id", "lang", F.pmod(F.hash("doc_id"), F.lit(SHARES)).alias("share"))
    # A common language is ranked in shares first, so that no task sees all of its documents.
    for group in (["lang", "share"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        sample = sample.withColumn("place", place).filter(F.col("place") <= per_language).drop("place")
    rows = usable.join(F.broadcast(sample.drop("share")), ["doc_id", "lang"]).select("lang", "text").toArrow().to_pylist()
    words: dict[str, Counter] = {}
    for row in rows:
        words.setdefault(row["lang"], Counter()).update(row["text"].lower().replace(".", " .").replace(",", " ,").split())
    languages = sorted(words)
    return LanguageModel(languages, pieces, [fit_pieces(words[x], pieces).tolist() for x in languages])


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of ``documents`` (doc_id, text) from their whole texts.

    Returns doc_id, lang_pred and score (its share of the probability of all
    languages), one row per input row.  A text that is NULL or has no letter, or
    a model without languages, gives ``und`` with score 0.  Ties go to the
    first language in alphabetical order.  Other columns of ``documents`` are ignored.
    """
    size = len(model.languages)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, chances = Vocabulary(model.pieces), np.array(model.chances).reshape(size, -1).T

        def logs(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            texts = [word.decode().lower() for word in words]
            found = [
                Lattice(texts[i : i + AT_ONCE], vocabulary).log_chances(chances) for i in range(0, len(texts), AT_ONCE)
            ]
            return np.full(len(words), size), np.concatenate([x.ravel() for x in found])

        table = WordTable(logs)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = detach_stops(part, find_words(part))
                hashes = word_hashes(part, words, lower_case=True)
                values, _ = table.spell(table.find(part, words.starts, words.ends, hashes))
                sums = np.concatenate([np.zeros((1, size)), np.cumsum(values.reshape(-1, size), axis=0)])
                totals = sums[words.first[1:]] - sums[words.first[:-1]]
                rows = slice(part.first, part.first + len(part))
                lettered = pc.fill_null(pc.match_substring_regex(batch.column("text")[rows], r"\p{L}"), False)
                lettered = lettered.to_numpy(zero_copy_only=False) & (size > 0)
                best = totals.argmax(axis=1) if size else np.zeros(len(part), int)
                ratios = np.exp(totals - totals.max(axis=1, keepdims=True, initial=-np.inf))
                names = np.array([*model.languages, UNDETERMINED], object)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[rows],
                        pa.array(names[np.where(lettered, best, size)], pa.string()),
                        pa.array(np.where(lettered, 1 / np.maximum(ratios.sum(axis=1), 1), 0.0)),
                    ],
                    ["doc_id", "lang_pred", "score"],
                )

    columns = documents.select(F.col("doc_id").cast("bigint"), "text")
    return columns.mapInArrow(convert, "doc_id bigint, lang_pred string, score double")
