"""Pack tokenised documents into training sequences of bounded length.

Documents become token pieces of at most one sequence.  The histogram of piece
lengths, which has no more entries than a sequence has tokens, is packed on its
own: lengths are placed longest first, each into the open packs that hold least
so far.  Packs of the same content are one pattern with a count.  Pieces then
find their place in a pattern by their rank among the pieces of their length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlake.llm.storage import stored
from ledgerlake.llm.word_table import Encoder, WordTable
from ledgerlake.llm.words import detach_stops, find_words, text_slices, word_hashes

SEQUENCE_TOKENS = 4096
RANK_GROUPS = 64
_RANK_BITS = 50


def _word_encoder(tokenizer_file: str) -> Encoder:
    """Encode distinct words; those of letters alone go through the tokenizer together."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    final = np.zeros(tokenizer.get_vocab_size(), bool)
    final[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [w.decode() for w in words]
        plain = np.array([t.isalpha() for t in texts], bool)
        found = tokenizer.encode(" ".join(t for t in texts if t.isalpha()), add_special_tokens=False)
        ids = np.array(found.ids, np.int64)
        ends = np.flatnonzero(final[ids]) + 1
        if len(ends) != plain.sum():
            plain[:], ids, ends = False, ids[:0], ends[:0]
        rest = [
            np.array(x.ids, np.int64)
            for x in tokenizer.encode_batch_fast(
                [t for t, p in zip(texts, plain, strict=True) if not p], add_special_tokens=False
            )
        ]
        # All plain words' ids come first, then the others'; bring them into the order of the words.
        counts = np.zeros(len(words), np.int64)
        counts[plain] = np.diff(ends, prepend=0)
        counts[~plain] = [len(x) for x in rest]
        values = np.zeros(counts.sum(), np.int64)
        of_plain = np.repeat(plain, counts)
        values[of_plain] = ids
        values[~of_plain] = np.concatenate([*rest, ids[:0]])
        return counts, values

    return encode


def token_pieces(documents: DataFrame, tokenizer_file: str, end_id: int, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) and cut each into pieces of ``longest`` tokens.

    Each document ends with ``end_id``; a NULL text counts as empty, so every
    document has a token.  Returns doc_id, start (tokens of the document before
    the piece), length, doc_tokens and ids (little-endian 32-bit integers).
    The tokenizer must lower-case texts, drop white space, split letters from
    other signs and mark the last token of each run of letters.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(_word_encoder(tokenizer_file))
        end, width = np.array([end_id], "<u4").tobytes(), 4 * longest
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = detach_stops(part, find_words(part))
                rows = table.find(part, words.starts, words.ends, word_hashes(part, words, lower_case=True))
                values, bounds = table.spell(rows)
                values, bounds = values.astype("<u4").tobytes(), (4 * bounds[words.first]).tolist()
                found = []
                for doc_id, a, b in zip(
                    batch.column("doc_id").slice(part.first, len(part)).to_pylist(), bounds[:-1], bounds[1:], strict=True
                ):
                    ids = values[a:b] + end
                    found += [(doc_id, i // 4, len(ids) // 4, ids[i : i + width]) for i in range(0, len(ids), width)]
                doc_ids, starts, totals, ids = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()),
                        pa.array(starts, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(totals, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    columns = documents.select(F.col("doc_id").cast("bigint"), "text")
    return columns.mapInArrow(convert, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary")


def pack_lengths(histogram: dict[int, int], longest: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths that fill ``longest`` well, each with its number of packs."""
    by_content: dict[int, list[tuple[list[int], int]]] = defaultdict(list)
    full = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            least = min(by_content, default=longest)
            if least + length > longest:
                pattern, count = [], left
            else:
                pattern, count = by_content[least].pop()
                if count > left:
                    by_content[least].append((pattern, count - left))
                    count = left
                if not by_content[least]:
                    del by_content[least]
            left -= count
            content = sum(pattern) + length
            (full if content == longest else by_content[content]).append(([*pattern, length], count))
    return full + [pack for packs in by_content.values() for pack in packs]


def _slots(patterns: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """For each place in a pattern, the ranks of the pieces that take it."""
    rows, next_rank, sequence = [], defaultdict(int), 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            rows.append(((length << _RANK_BITS) + next_rank[length], sequence, offset))
            next_rank[length] += count
            offset += length
        sequence += count
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return dict(zip(("rank", "sequence_id", "offset"), table.T, strict=True))


def place_pieces(pieces: DataFrame, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which has doc_id, start and length (1 to ``longest``).

    Sequences are numbered from 0 and hold their pieces without gaps.
    ``pieces`` must be a stored table, as it is read more than once.
    """
    group = F.pmod(F.xxhash64("doc_id", "start"), F.lit(RANK_GROUPS))
    pieces = pieces.withColumn("rank_group", group)
    # At most longest * RANK_GROUPS rows, whatever the number of pieces.
    sizes = pieces.groupBy("length", "rank_group").agg(F.count("*").alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "rank_group", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = _slots(pack_lengths(histogram, longest))

    in_group = Window.partitionBy("length", "rank_group").orderBy("doc_id", "start")
    ranked = (
        pieces.withColumn("rank", F.row_number().over(in_group) - 1)
        .join(F.broadcast(before), ["length", "rank_group"])
        .withColumn("rank", F.col("rank") + F.col("before"))
        .drop("rank_group", "before")
    )

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = np.asarray(batch.column("rank")) + (np.asarray(batch.column("length")).astype(np.int64) << _RANK_BITS)
            slot = np.searchsorted(slots["rank"], rank, side="right") - 1
            sequence = slots["sequence_id"][slot] + rank - slots["rank"][slot]
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence), pa.array(slots["offset"][slot])],
                [*kept.schema.names, "sequence_id", "offset"],
            )

    schema = ranked.drop("rank").schema.add("sequence_id", LongType()).add("offset", LongType())
    return ranked.mapInArrow(convert, schema)


def training_sequences(documents: DataFrame, tokenizer_file: str, end_id: int, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """The packed sequences themselves: sequence_id, doc_ids and ids, in order of offset."""
    pieces = stored(token_pieces(documents, tokenizer_file, end_id, longest), "token-pieces")
    placed = place_pieces(pieces.select("doc_id", "start", "length"), longest)
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed.join(pieces.select("doc_id", "start", "ids"), ["doc_id", "start"])
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.aggregate("parts.ids", F.lit(b""), lambda joined, ids: F.concat(joined, ids)).alias("ids"),
        )
    )
