"""SentencePiece byte-pair encoding through a table of prefixes, and decoding.

The encoding of a text's prefix has one last token.  It is a piece that ends
there, as an automaton finds them, and that stays apart from the last token of
the prefix before it.  So one pass fills a table of last tokens, and the ids
follow backwards from the end.  Pieces hold a space only in front, and no line
end, so a text is encoded word by word and each distinct word once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.word_table import WordTable, joined
from ledgerlake.llm.words import SLICE_BYTES, TextSlice, Words, text_slices, word_hashes

SPACE = "▁"
_BASE = -1
_MOST_PAIRS = 2_000_000


@dataclass
class PieceVocabulary:
    """Pieces with their merge order, and for each the two pieces whose merge makes it."""

    texts: list[str]
    order: list[int]
    parts: list[tuple[int, int] | None]
    usable: list[int]
    byte_ids: list[int]
    begin_id: int
    end_id: int

    @classmethod
    def read(cls, model_file: str) -> PieceVocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        texts = [model.id_to_piece(i) for i in ids]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        known = {texts[i]: i for i in ids if i not in special}
        order = [_BASE] * len(texts)
        for place, i in enumerate(sorted(known.values(), key=model.get_score, reverse=True)):
            if len(texts[i]) > 1:
                order[i] = place
        parts = [_last_merge(t, known, order) if len(t) > 1 and known.get(t) == i else None for i, t in enumerate(texts)]
        usable = [i for i in known.values() if len(texts[i]) == 1 or parts[i]]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        return cls(texts, order, parts, usable, byte_ids, model.bos_id(), model.eos_id())

    def piece_bytes(self) -> list[bytes]:
        """What each id decodes to; begin, end and unused ids to nothing."""
        found = [b""] * len(self.texts)
        for i in self.usable:
            found[i] = self.texts[i].replace(SPACE, " ").encode()
        for byte, i in enumerate(self.byte_ids):
            found[i] = bytes([byte])
        return found


def _last_merge(text: str, known: dict[str, int], order: list[int]) -> tuple[int, int] | None:
    """The two pieces that merging ``text`` from its characters joins last, if it gets there."""
    symbols = list(text)
    while len(symbols) > 1:
        ranks = [(order[known[a + b]], i) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in known]
        if not ranks:
            return None
        at = min(ranks)[1]
        if len(symbols) == 2:
            return (known[symbols[0]], known[symbols[1]]) if symbols[0] in known and symbols[1] in known else None
        symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
    return None


class PieceEncoder:
    """Encodes words, given as text with ``SPACE`` for spaces."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.known = {vocabulary.texts[i]: i for i in vocabulary.usable}
        self.lengths = [len(t) for t in vocabulary.texts]
        self.automaton = ahocorasick.Automaton()
        for i in vocabulary.usable:
            self.automaton.add_word(vocabulary.texts[i], i)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether the two pieces, written together, are encoded as just these two.

        Merges are undone from the last; before each, the pieces that then met
        at the border must not have had an earlier merge of their own.
        """
        v = self.vocabulary
        limit = len(v.texts)
        while True:
            both = self.known.get(v.texts[left] + v.texts[right])
            if both is not None and v.order[both] < limit:
                return False
            if v.order[left] > v.order[right]:
                limit, left = v.order[left], v.parts[left][1]
            elif v.order[right] != _BASE:
                limit, right = v.order[right] + 1, v.parts[right][0]
            else:
                return True

    def encode(self, word: str) -> list[int]:
        last: list[int | None] = [None] * (len(word) + 1)
        pairs, lengths = self.pairs, self.lengths
        for end, piece in self.automaton.iter(word):
            if last[end + 1] is not None:
                continue
            start = end + 1 - lengths[piece]
            before = last[start]
            if start and before is not None:
                fits = pairs.get((before, piece))
                if fits is None:
                    if len(pairs) >= _MOST_PAIRS:
                        pairs.clear()
                    fits = pairs[before, piece] = self.stay_apart(before, piece)
                if not fits:
                    continue
            last[end + 1] = piece
        ids, end = [], len(word)
        while end:
            piece = last[end]
            if piece is None:  # a character outside the vocabulary is written as its bytes
                ids += [self.vocabulary.byte_ids[b] for b in reversed(word[end - 1].encode())]
                end -= 1
            else:
                ids.append(piece)
                end -= lengths[piece]
        return ids[::-1]


def _find_chunks(part: TextSlice) -> Words:
    """Words with the spaces before them; a line end is a word of its own."""
    data = part.data
    space, line = data == 0x20, data == 0x0A
    begins = space | line
    begins[1:] &= ~(space[1:] & space[:-1])
    begins[1:] |= line[:-1]
    begins[part.offsets[:-1][part.offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins)
    return Words(starts, np.append(starts[1:], len(data)), np.searchsorted(starts, part.offsets))


def encode_documents(documents: DataFrame, model_file: str) -> DataFrame:
    """Encode ``documents`` (doc_id, text) with begin and end ids, and decode the ids again.

    Returns doc_id, ids (little-endian 32-bit integers) and decoded, one row per
    input row.  A NULL text counts as empty and has the begin and end ids only.
    The model must be one of byte-pair merges that leaves texts as they are,
    puts a space in front and writes unknown characters as bytes.
    Other columns of ``documents`` are ignored.
    """
    vocabulary = PieceVocabulary.read(model_file)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(vocabulary)

        def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
            ids = [encoder.encode(w.decode().replace(" ", SPACE)) for w in words]
            return np.array([len(x) for x in ids], np.int64), np.array([i for x in ids for i in x], np.int64)

        table = WordTable(encode)
        spelled = vocabulary.piece_bytes()
        counts = np.array([len(x) for x in spelled])
        starts, letters = np.cumsum(counts) - counts, np.frombuffer(b"".join(spelled), np.uint8)
        begin, end = (np.array([i], "<u4").tobytes() for i in (vocabulary.begin_id, vocabulary.end_id))
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = _find_chunks(part)
                hashes = word_hashes(part, words, lower_case=False)
                ids, bounds = table.spell(table.find(part, words.starts, words.ends, hashes))
                text, at = joined(starts[ids], counts[ids], letters)
                bounds = bounds[words.first]
                ids, text, at = ids.astype("<u4").tobytes(), text.tobytes(), at[bounds].tolist()
                spans = (4 * bounds).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, len(part)),
                        pa.array([begin + ids[a:b] + end for a, b in zip(spans[:-1], spans[1:], strict=True)], pa.binary()),
                        pa.array([text[a + 1 : b].decode() for a, b in zip(at[:-1], at[1:], strict=True)], pa.string()),
                    ],
                    ["doc_id", "ids", "decoded"],
                )

    text = F.translate("text", SPACE, " ")
    columns = documents.select(
        F.col("doc_id").cast("bigint"), F.when(F.col("text") != "", F.concat(F.lit(" "), text)).alias("text")
    )
    return columns.mapInArrow(convert, "doc_id bigint, ids binary, decoded string")
