"""Find the licences that texts name or quote, through an index of rare licence words.

A template is the name of a licence or the opening of its notice.  The index
holds each template's rarest words only, by how many texts of the corpus have
them, with their positions in the template.  A rare word of a text thus says at
once where a template would begin.  A name must then be there word for word; a
notice needs most of its rare words in about the right places, and its key
phrase word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import TextSlice, Words, find_words, text_slices, word_hashes

# Names that most texts use, and other names and versions.
COMMON_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NAMES = COMMON_NAMES | {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license version 2 0": "apache-2.0",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "isc license": "isc",
}
# Openings of notices, each with the label and the phrase that it cannot do without.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": ("mit", "to deal in the software without restriction"),
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": ("bsd", "redistribution and use in source and binary forms"),
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": ("isc", "for any purpose with or without fee"),
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": ("gpl", "as published by the free software foundation"),
}
INDEX_WORDS = 6
# Words that a notice may have more or fewer than its template, and the share of index words that must be there.
SLACK = 8
LEAST_SHARE = 0.6

_IS_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)], bool)


@dataclass
class Template:
    text: str
    label: str
    key_phrase: str | None
    hashes: np.ndarray
    # Positions of its rarest words.
    rare: np.ndarray

    @property
    def size(self) -> int:
        return len(self.hashes)


def _hashes(text: str) -> np.ndarray:
    (part,) = text_slices(pa.array([text]))
    return word_hashes(part, find_words(part, _IS_WORD), lower_case=True)


def _words(part: TextSlice) -> tuple[Words, np.ndarray]:
    words = find_words(part, _IS_WORD)
    return words, word_hashes(part, words, lower_case=True)


def license_words() -> np.ndarray:
    """Hashes of all words of the templates, in order."""
    return np.unique(np.concatenate([_hashes(text) for text in (*NAMES, *NOTICES)]))


def count_license_words(documents: DataFrame) -> dict[int, int]:
    """In how many texts each word of the templates occurs."""
    vocabulary = license_words()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words, hashes = _words(part)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                met = vocabulary[place] == hashes
                pairs = np.unique(words.text_of_each()[met] * len(vocabulary) + place[met])
                found, texts = np.unique(pairs % len(vocabulary), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(texts)], ["word", "texts"])

    counts = documents.select("text").mapInArrow(count, "word bigint, texts bigint").groupBy("word").agg(F.sum("texts").alias("texts"))
    return {int(vocabulary[r["word"]]): r["texts"] for r in counts.collect()}


def make_templates(texts_with: dict[int, int]) -> list[Template]:
    """The templates with their rarest words: one of a name, some of a notice."""

    def template(text: str, label: str, key_phrase: str | None, count: int) -> Template:
        hashes = _hashes(text)
        often = np.array([texts_with.get(h, 0) for h in hashes.tolist()])
        return Template(text, label, key_phrase, hashes, np.argsort(often, kind="stable")[:count])

    names = [template(text, label, None, 1) for text, label in NAMES.items()]
    return names + [template(text, label, phrase, INDEX_WORDS) for text, (label, phrase) in NOTICES.items()]


def _stands_at(hashes: np.ndarray, wanted: np.ndarray, start: np.ndarray, first: np.ndarray | int, end: np.ndarray | int) -> np.ndarray:
    """Those of ``start`` where all ``wanted`` words follow each other inside their text, which is [first, end)."""
    start = start[(start >= first) & (start + len(wanted) <= end)].astype(np.int64)
    for place, word in enumerate(wanted):
        start = start[hashes[start + place] == word]
    return start


def _notice_places(hashes: np.ndarray, template: Template, starts: np.ndarray, first: int, end: int) -> Iterator[tuple[int, float]]:
    """Start and score of each copy of a notice in the text [first, end), where rare words say that it might begin at ``starts``."""
    phrase, after = _hashes(template.key_phrase), first
    for k, start in enumerate(starts.tolist()):
        # Rare words must agree on where the notice begins, give or take some words.
        near = starts[k : int(np.searchsorted(starts, start + SLACK, side="right"))]
        if start + SLACK < after or len(near) < LEAST_SHARE * len(template.rare):
            continue
        values, times = np.unique(near, return_counts=True)
        low = max(int(values[times.argmax()]), after)
        high = min(low + template.size + SLACK, end)
        if len(_stands_at(hashes, phrase, np.arange(low, high), low, high)):
            yield low, float(np.isin(template.hashes, hashes[low:high]).mean())
            after = low + template.size


def find_places(part: TextSlice, templates: list[Template]) -> tuple[Words, list[tuple[int, int, int, float]]]:
    """All words of a slice, and where templates are: text, word of the slice, template and score, in order."""
    words, hashes = _words(part)
    text = words.text_of_each()
    postings = sorted((int(t.hashes[p]), i, int(p)) for i, t in enumerate(templates) for p in t.rare)
    indexed = np.unique(np.array([h for h, *_ in postings], np.uint64))
    at = np.minimum(np.searchsorted(indexed, hashes), len(indexed) - 1)
    hits = np.flatnonzero(indexed[at] == hashes)
    if not len(hits):
        return words, []
    by_word = {int(h): hits[hashes[hits] == h] for h in np.unique(hashes[hits])}
    starts: dict[int, list[np.ndarray]] = {}
    for word, i, place in postings:
        if word in by_word:
            starts.setdefault(i, []).append(np.stack([by_word[word] - place, text[by_word[word]]]))
    found = []
    for i, hits_of in starts.items():
        template, (start, owner) = templates[i], np.concatenate(hits_of, axis=1)
        if template.key_phrase is None:
            exact = _stands_at(hashes, template.hashes, start, words.first[owner], words.first[owner + 1])
            found += [(int(text[s]), int(s), i, 1.0) for s in exact]
            continue
        for one in np.unique(owner).tolist():
            bounds = int(words.first[one]), int(words.first[one + 1])
            found += [(one, at, i, score) for at, score in _notice_places(hashes, template, np.sort(start[owner == one]), *bounds)]
    return words, sorted(found)


def find_licenses(documents: DataFrame) -> DataFrame:
    """The licences that ``documents`` (doc_id, text) name or quote.

    Words are runs of letters and digits, in any case.  Returns doc_id, n_words
    and places (label, template, start in words and score, the share of the
    template that is there), in order, one row per input row.  A NULL or empty
    text has no words and no places.  Other columns of ``documents`` are ignored.
    """
    templates = make_templates(count_license_words(documents))
    place = {"label": pa.string(), "template": pa.string(), "start": pa.int64(), "score": pa.float64()}

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words, found = find_places(part, templates)
                places: list[list[dict]] = [[] for _ in range(len(part))]
                for text, start, i, score in found:
                    values = (templates[i].label, templates[i].text, start - int(words.first[text]), score)
                    places[text].append(dict(zip(place, values, strict=True)))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(part.first, len(part)),
                        pa.array(words.counts),
                        pa.array(places, pa.list_(pa.struct(list(place.items())))),
                    ],
                    ["doc_id", "n_words", "places"],
                )

    columns = documents.select(F.col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, n_words bigint, places array<struct<label:string,template:string,start:bigint,score:double>>"
    return columns.mapInArrow(convert, schema)
