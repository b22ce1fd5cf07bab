"""Align the tokens of two tokenizers over the same text.

Both tokenise whole texts.  Where a token that begins with a space starts in
both, the texts fall into windows of a word or so.  A window's ids decide how
its tokens align, so each task works that out once for each pair of id lists
that it meets, and looks it up from then on.

How often two ids end together is counted over the corpus.  Pairs that make up
a fixed share of all links are few and go to every task; the links of rarer
pairs are joined to their counts.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import mix, text_slices

FREQUENT_SHARE = 1 / 1_000_000
MOST_WINDOWS = 500_000
_SPACE = 0x20
# How byte-level tokenizers split a text before they merge bytes.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Signs that every release of the character tables treats alike.
_SETTLED = re.compile(r"[\x00-\x7f\xa0-\u036f\u0400-\u0481\u2010-\u2027\u2030-\u205e\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5]*")


@dataclass
class Vocabulary:
    """The bytes of each token, by id."""

    tokens: list[bytes]

    def __post_init__(self) -> None:
        self.lengths = np.array([len(t) for t in self.tokens])
        self.after_space = np.array([t[:1] == b" " for t in self.tokens])

    def spell(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


Encoder = Callable[[list[str]], list[np.ndarray]]


@functools.cache
def _exact_tokenizer(file: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    return tokenizer


@functools.cache
def byte_level_tokenizer(file: str, ranks_file: str) -> tuple[Vocabulary, Encoder]:
    """A byte-level tokenizer; special tokens inside a text count as plain text.

    ``ranks_file`` has the same vocabulary for a faster library.  The two may
    tell letters from other signs by different releases of the character
    tables, so texts with rare characters go through the first.
    """
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("ranks", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if _SETTLED.fullmatch(text):
            return np.array(fast.encode_ordinary(text), np.int64)
        return np.array(_exact_tokenizer(file).encode(text, add_special_tokens=False).ids, np.int64)

    return Vocabulary(sorted(ranks, key=ranks.__getitem__)), lambda texts: [encode(f" {t}") for t in texts]


@functools.cache
def piece_tokenizer(file: str) -> tuple[Vocabulary, Encoder]:
    """A SentencePiece tokenizer that puts a space in front of each text by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=file)
    tokens = [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))
    ]
    return Vocabulary(tokens), lambda texts: [np.array(ids, np.int64) for ids in model.encode(texts, num_threads=1)]


def _window_hashes(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each stretch of ``ids``: a sum with a value of its own for each id at each place."""
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(ids)) - np.repeat(first, sizes)
    return np.add.reduceat(mix(((place << 32) + ids + 1).astype(np.uint64)), first)


class Aligner:
    """Aligns texts window by window, and remembers the windows that it has met by their ids."""

    def __init__(self, first: Vocabulary, second: Vocabulary):
        self.first, self.second = first, second
        # Ids as written in groups: within one, at the end of its first half, at its end, and at a window's.
        self.written = [[f"{i}{sign}".encode() for i in range(len(v.tokens))] for v, signs in ((first, ",|"), (second, ",;\n")) for sign in signs]
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[bytes, int] = {}
        self.groups: list[bytes] = []
        self.links: list[bytes] = []

    def _learn(self, a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> None:
        """Align new windows, given end to end with their numbers of tokens."""
        shared, last_a, last_b = np.intersect1d(
            np.cumsum(self.first.lengths[a]), np.cumsum(self.second.lengths[b]), assume_unique=True, return_indices=True
        )
        window_ends = np.isin(last_a, np.cumsum(sizes_a) - 1, assume_unique=True)
        kind_a, kind_b = np.zeros(len(a), np.int64), np.full(len(b), 2)
        kind_a[last_a], kind_b[last_b] = 1, 3 + window_ends
        # Each group's tokens of the first kind come before those of the second.
        group = np.concatenate([np.searchsorted(last_a, np.arange(len(a))) * 2, np.searchsorted(last_b, np.arange(len(b))) * 2 + 1])
        order = np.argsort(group, kind="stable")
        written, ids, kinds = self.written, np.concatenate([a, b])[order].tolist(), np.concatenate([kind_a, kind_b])[order].tolist()
        self.groups += b"".join([written[k][i] for k, i in zip(kinds, ids, strict=True)]).split(b"\n")[:-1]
        links = (a[last_a] * len(self.second.tokens) + b[last_b]).astype("<u4").tobytes()
        bounds = [0, *(4 * (np.flatnonzero(window_ends) + 1)).tolist()]
        self.links += [links[i:k] for i, k in zip(bounds[:-1], bounds[1:], strict=True)]

    def align(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[bytes, bytes]]:
        """Groups and links of texts, as ``align_documents`` returns them.

        Each text has tokens on both sides, which spell the same and begin with a space.
        """
        if not texts:
            return []
        a, b = (np.concatenate(ids) for ids in zip(*texts, strict=True))
        # A window ends where the next token begins with a space on both sides, as each text does.
        close_a = np.append(np.flatnonzero(self.first.after_space[a[1:]]), len(a) - 1)
        close_b = np.append(np.flatnonzero(self.second.after_space[b[1:]]), len(b) - 1)
        ends_a, ends_b = np.cumsum(self.first.lengths[a])[close_a], np.cumsum(self.second.lengths[b])[close_b]
        _, i, j = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        to_a, to_b = close_a[i] + 1, close_b[j] + 1
        if len(self.rows) + len(to_a) > MOST_WINDOWS:
            self._forget()
        sizes_a, sizes_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
        hashes = _window_hashes(a, sizes_a) ^ mix(_window_hashes(b, sizes_b))
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        # Distinct windows in the order of the text, from which new ones are taken.
        order = np.argsort(first)
        first, which = first[order], np.argsort(order)[which]
        # The sign keeps the ids of both sides apart in a key.
        ids_a, ids_b = a.astype("<i4").tobytes(), (-1 - b).astype("<i4").tobytes()
        spans = ((4 * x[first]).tolist() for x in (to_a - sizes_a, to_a, to_b - sizes_b, to_b))
        rows, known, new = [], self.rows, []
        for window, i, k, j, m in zip(first.tolist(), *spans, strict=True):
            key = ids_a[i:k] + ids_b[j:m]
            row = known.get(key)
            if row is None:
                row = known[key] = len(known)
                new.append(window)
            rows.append(row)
        if new:
            is_new = np.zeros(len(to_a), bool)
            is_new[new] = True
            self._learn(a[np.repeat(is_new, sizes_a)], b[np.repeat(is_new, sizes_b)], sizes_a[is_new], sizes_b[is_new])
        groups, links = [self.groups[r] for r in rows], [self.links[r] for r in rows]
        found = which.tolist()
        bounds = (np.searchsorted(to_a, np.cumsum([len(t[0]) for t in texts])) + 1).tolist()
        windows = [found[x:y] for x, y in zip([0, *bounds[:-1]], bounds, strict=True)]
        return [(b";".join([groups[w] for w in text]), b"".join([links[w] for w in text])) for text in windows]


Tokenizers = Callable[[], tuple[tuple[Vocabulary, Encoder], tuple[Vocabulary, Encoder]]]


def align_documents(documents: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Tokenise ``documents`` (doc_id, text) twice, and group the tokens between places where both end one.

    ``tokenizers`` is called in each task; a worker keeps what it has loaded.  Returns doc_id, n_a, n_b, groups
    (``a1,a2|b1;a3|b2,b3``: ids of both, in order) and links (the ids that end
    together, as unsigned 32-bit numbers: the first times the size of the second
    vocabulary, plus the second), one row per input row.  A text that is NULL or
    empty, or that either tokenizer does not spell exactly with one space in
    front, has no tokens.  Other columns of ``documents`` are ignored.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (first, encode_first), (second, encode_second) = tokenizers()
        if len(first.tokens) * len(second.tokens) > 1 << 32:
            raise ValueError("pairs of ids do not fit into 32 bits")
        aligner = Aligner(first, second)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                rows = batch.slice(part.first, len(part))
                texts = [t or "" for t in rows.column("text").to_pylist()]
                tokens = list(zip(encode_first(texts), encode_second(texts), strict=True))
                found = [(0, 0, b"", b"")] * len(texts)
                exact = [
                    i for i, (text, (a, b)) in enumerate(zip(texts, tokens, strict=True))
                    if text and first.spell(a) == second.spell(b) == b" " + text.encode()
                ]
                for i, aligned in zip(exact, aligner.align([tokens[i] for i in exact]), strict=True):
                    found[i] = (*map(len, tokens[i]), *aligned)
                n_a, n_b, groups, links = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array(n_a, pa.int64()),
                        pa.array(n_b, pa.int64()),
                        pa.array(groups, pa.binary()).cast(pa.string()),
                        pa.array(links, pa.binary()),
                    ],
                    ["doc_id", "n_a", "n_b", "groups", "links"],
                )

    columns = documents.select(F.col("doc_id").cast("bigint"), "text")
    return columns.mapInArrow(convert, "doc_id bigint, n_a bigint, n_b bigint, groups string, links binary")


def count_links(aligned: DataFrame, second_size: int) -> DataFrame:
    """code, times and is_best of all linked pairs of ids: whether no other pair with the same second id has more links."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, times = np.unique(np.frombuffer(b"".join(batch.column("links").to_pylist()), "<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(times)], ["code", "times"])

    counts = aligned.select("links").mapInArrow(count, "code bigint, times bigint").groupBy("code").agg(F.sum("times").alias("times"))
    counts = stored(counts, "link-counts")
    best = counts.groupBy((F.col("code") % second_size).alias("second")).agg(F.max("times").alias("most"))
    joined = counts.join(best, F.col("code") % second_size == F.col("second"))
    return joined.select("code", "times", (F.col("times") == F.col("most")).alias("is_best"))


def rate_links(aligned: DataFrame, second_size: int) -> DataFrame:
    """Add n_links, n_best and count_sum to ``aligned``, a stored table with the column links.

    ``count_sum`` adds up how often the ids of each link are linked in the whole
    table; ``n_best`` counts the links that are among the commonest of their
    second id.  All other columns stay.
    """
    counts = stored(count_links(aligned, second_size), "rated-links")
    total = counts.agg(F.sum("times")).first()[0] or 0
    is_frequent = F.col("times") >= FREQUENT_SHARE * total
    # Pairs with at least this share of all links: no more than its inverse.
    frequent = counts.filter(is_frequent).toArrow().sort_by("code")
    codes, times, best = (np.asarray(frequent.column(c)) for c in ("code", "times", "is_best"))
    kept = [c for c in aligned.columns if c != "links"]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            links = [np.frombuffer(x, "<u4").astype(np.int64) for x in batch.column("links").to_pylist()]
            sums = []
            for each in links:
                place = np.minimum(np.searchsorted(codes, each), max(len(codes) - 1, 0))
                known = codes[place] == each if len(codes) else np.zeros(len(each), bool)
                place = place[known]
                sums.append((len(each), int(best[place].sum()), int(times[place].sum()), each[~known]))
            n, n_best, total, rare = zip(*sums, strict=True)
            added = [pa.array(x, pa.int64()) for x in (n, n_best, total)] + [pa.array(rare, pa.list_(pa.int64()))]
            rows = batch.select(kept)
            yield pa.RecordBatch.from_arrays([*rows.columns, *added], [*kept, "n_links", "n_best", "count_sum", "rare"])

    schema = ", ".join(f"`{n}` {t}" for n, t in aligned.select(kept).dtypes)
    rated = aligned.mapInArrow(rate, f"{schema}, n_links bigint, n_best bigint, count_sum bigint, rare array<bigint>")
    rated = stored(rated.withColumn("row", F.monotonically_increasing_id()), "rated-documents")
    rare = (
        rated.select("row", F.explode("rare").alias("code"))
        .join(counts.filter(~is_frequent), "code")
        .groupBy("row")
        .agg(F.count_if("is_best").alias("rare_best"), F.sum("times").alias("rare_sum"))
    )
    more = {c: F.col(c) + F.coalesce(r, F.lit(0)) for c, r in (("n_best", "rare_best"), ("count_sum", "rare_sum"))}
    return rated.join(rare, "row", "left").withColumns(more).drop("row", "rare", "rare_best", "rare_sum")
