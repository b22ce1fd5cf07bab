"""Secrets in texts, found through an inverted index of trigrams.

From each rule's pattern follows a Boolean query: trigrams that every match
must contain.  Documents are indexed block by block: for each trigram that a
query names, the rows of the block that contain it.  Posting lists are
intersected and united as the query says, and the pattern then runs over the
candidates alone.  A rule whose pattern has no mandatory trigram scans all.
"""

from __future__ import annotations

import re
import re._constants as node
import re._parser as parser
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 500
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long the match (or a group of it) must be."""

    kind: str
    pattern: str
    shortest: int = 0
    group: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=8,
        group=2,
        ignore_case=True,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
FURTHER_RULES = (
    Rule("key_block", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("hub_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    # The scheme's length is limited, or each letter of a long run would be tried as its start.
    Rule("login_url", r"[a-z][a-z0-9+.-]{0,30}://[^\s/:@]+:[^\s/:@]+@[A-Za-z0-9.-]+"),
)

Query = tuple[frozenset[frozenset[str]], ...]


def _choices(item: tuple) -> set[str] | None:
    """All strings that a part of a pattern can match, or None if they are many."""
    kind, value = item
    if kind is node.LITERAL:
        return {chr(value)}
    if kind is node.IN and all(k is node.LITERAL for k, _ in value):
        return {chr(v) for _, v in value}
    if kind is node.SUBPATTERN:
        return _sequence_choices(value[-1])
    if kind is node.BRANCH:
        branches = [_sequence_choices(x) for x in value[1]]
        return None if None in branches else set().union(*branches)
    if kind is node.MAX_REPEAT and value[0] == 0 and value[1] == 1:
        once = _sequence_choices(value[2])
        return None if once is None else once | {""}
    return None


def _sequence_choices(items: parser.SubPattern) -> set[str] | None:
    strings = {""}
    for item in items:
        more = _choices(item)
        if more is None or len(strings) * len(more) > MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in more}
    return strings


def trigram_query(pattern: str) -> Query:
    """Trigrams that a match must contain, in lower case: all clauses hold, each
    by one of its sets of trigrams.  No clause means that any text can match."""
    clauses, strings = [], {""}
    for item in [*parser.parse(pattern), (node.ANY, None)]:
        more = _choices(item)
        if more is not None and len(strings) * len(more) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in more}
            continue
        sets = {frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in strings}
        if frozenset() not in sets:
            clauses.append(frozenset(x for x in sets if not any(y < x for y in sets)))
        strings = more if more is not None else {""}
    return tuple(clauses)


def _candidates(query: Query, postings: dict[str, set[int]], rows: int) -> list[int]:
    found = set(range(rows))
    for clause in query:
        found &= set().union(*(set.intersection(*(postings[t] for t in trigrams)) for trigrams in clause))
    return sorted(found)


class Scanner:
    """Finds secrets in blocks of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(order, rule, rule.compiled(), trigram_query(rule.pattern)) for order, rule in enumerate(rules)]
        self.trigrams = {t for *_, query in self.rules for clause in query for x in clause for t in x}

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """For each text, (start, place of the rule, end) of its secrets, in order."""
        lowered = [x.lower() for x in texts]
        postings = {t: {i for i, x in enumerate(lowered) if t in x} for t in self.trigrams}
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for order, rule, pattern, query in self.rules:
            for i in _candidates(query, postings, len(texts)):
                for match in pattern.finditer(texts[i]):
                    if len(match[rule.group]) >= rule.shortest:
                        found[i].append((match.start(), order, match.end()))
        return [sorted(x) for x in found]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            rows = batch.slice(at, BLOCK_ROWS)
            yield rows, [x or "" for x in rows.column("text").to_pylist()]


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """The secrets in each of ``documents`` (doc_id, text), one row per input row.

    Returns doc_id and spans, an array of (kind, start, end) in code points, end
    exclusive, by start and then in the order of ``rules``.  Matches of one rule
    do not overlap; too short ones are dropped.  A NULL text has none.  Other
    columns of ``documents`` are ignored.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for rows, texts in _blocks(batches):
            found = [[(rules[k].kind, a, b) for a, k, b in x] for x in scanner.spans(texts)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "spans"]
            )

    columns = documents.select(F.col("doc_id").cast("bigint"), "text")
    return columns.mapInArrow(convert, "doc_id bigint, spans array<struct<kind string, start bigint, end bigint>>")


def mask_secrets(documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """``documents`` with each secret in ``text`` replaced by its kind in brackets; all else stays."""

    def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
        parts, done = [], 0
        for start, order, end in spans:
            if start >= done:
                parts += [text[done:start], f"[{rules[order].kind}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for rows, texts in _blocks(batches):
            place = rows.schema.get_field_index("text")
            changed = [masked(t, s) if s else t for t, s in zip(texts, scanner.spans(texts), strict=True)]
            column = pa.array(changed, rows.schema.field(place).type, mask=rows.column(place).is_null().to_numpy(False))
            yield rows.set_column(place, rows.schema.field(place), column)

    return documents.mapInArrow(convert, documents.schema)
