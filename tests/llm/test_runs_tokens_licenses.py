"""Runs, token alignment and licence places against brute-force versions, on small texts made up here."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import alignment, license_scan
from ledgerlake.llm.periodic_runs import collapse_runs
from ledgerlake.llm.storage import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, runs string, links string, row string"


def _prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["la", "to", "mi", "ré", "ka"]) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \t\n", 3: "one", 4: "ha " * 5, 5: "ha " * 6, 6: "a b a b a b a b", 7: "a b a b a b a"}
    texts |= {8: "x" * 3000, 9: "x y " * 4000, 10: _prose(rng, 5000), 11: "日本語 ▁ é 🙂 a", 12: "<|endoftext|> a-b. <s> c,", 13: texts[5]}
    for i in range(20, 70):
        words = [rng.choice("abc") for _ in range(rng.randint(0, 12))]
        loop = [rng.choice("ab") for _ in range(rng.randint(1, 6))] * rng.randint(1, 9)
        texts[i] = " ".join(words + loop + words[::-1] + loop)
    for i in range(70, 90):
        texts[i] = f"{_prose(rng, rng.randint(1, 80))}\n\n{_prose(rng, 5)},  {rng.randint(0, 10**9)}"
    return texts


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "clash", "clash", "clash") for i, t in texts.items()] + [(None, "ha " * 6, None, None, None), (5, texts[5], None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    stretches: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and j > i:
                stretches.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, end - start, q) for (start, end), q in stretches.items())


def test_runs_and_collapsed_texts(documents, texts):
    found = collapse_runs(documents).collect()
    assert len(found) == len(texts) + 2
    for r in found:
        words = WORD.findall((texts[5] if r["doc_id"] is None else texts[r["doc_id"]]) or "")
        runs = _runs(words) if len(words) < 3000 else None
        if runs is None:
            assert r["doc_id"] == 10 and not r["runs"] or r["doc_id"] == 9 and [tuple(x) for x in r["runs"]] == [(0, 8000, 2)]
            continue
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        assert [tuple(x) for x in r["runs"]] == runs and r["n_words"] == len(words)
        assert r["text"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def _tokenizers():

    def file(name: str) -> str:
        return os.path.join(os.environ["TOKENIZER_DIR"], name)

    byte_level = alignment.byte_level_tokenizer(file("byte_bpe_50k.json"), file("byte_bpe_50k.tiktoken"))
    return byte_level, alignment.piece_tokenizer(file("piece_bpe_32k.model"))


def _aligned(text: str | None, tokenizers) -> tuple[list[int], list[int], list[tuple[list[int], list[int]]]]:
    import sentencepiece
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    exact.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [exact.encode(f" {text}", add_special_tokens=False).ids, pieces.encode(text)] if text else [[], []]
    ends: list[dict[int, int]] = [{}, {}]
    for side, (vocabulary, _) in enumerate(tokenizers):
        spelled = b"".join(vocabulary.tokens[i] for i in ids[side])
        if not text or spelled != f" {text}".encode():
            return [], [], []
        at = 0
        for n, i in enumerate(ids[side]):
            at += len(vocabulary.tokens[i])
            ends[side][at] = n + 1
    groups, i, j = [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        groups.append((ids[0][i : ends[0][end]], ids[1][j : ends[1][end]]))
        i, j = ends[0][end], ends[1][end]
    return *ids, groups


def test_tokens_are_grouped_between_shared_ends(documents, texts, monkeypatch):
    tokenizers = _tokenizers()
    size = len(tokenizers[1][0].tokens)
    expected = {i: _aligned(t, tokenizers) for i, t in texts.items() if i != 9} | {None: _aligned(texts[5], tokenizers)}
    rows = documents.filter("doc_id IS NULL OR doc_id != 9")
    aligned = stored(alignment.align_documents(rows, _tokenizers), "test-aligned")
    counts: Counter = Counter()
    for r in aligned.collect():
        a, b, groups = expected[r["doc_id"]]
        assert (r["n_a"], r["n_b"]) == (len(a), len(b))
        assert r["groups"] == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        counts.update((x[-1], y[-1]) for x, y in groups)
    best: dict[int, int] = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    # All pairs are frequent at first, then none is.
    for share in (0.0, 2.0):
        monkeypatch.setattr(alignment, "FREQUENT_SHARE", share)
        for r in alignment.rate_links(aligned, size).collect():
            links = [(x[-1], y[-1]) for x, y in expected[r["doc_id"]][2]]
            n_best = sum(counts[link] == best[link[1]] for link in links)
            assert (r["n_links"], r["n_best"], r["count_sum"]) == (len(links), n_best, sum(counts[x] for x in links))


def test_both_byte_level_libraries_agree_on_settled_characters():
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    (_, encode), _ = _tokenizers()
    signs = [chr(i) for i in range(0x3100) if alignment._SETTLED.fullmatch(chr(i))]
    samples = [f"a{c}b 1{c}2 {c} .{c}!  {c}" for c in signs]
    assert [x.tolist() for x in encode(samples)] == [x.ids for x in exact.encode_batch([f" {s}" for s in samples], add_special_tokens=False)]


def test_licenses_are_found_in_place(spark):
    mit = next(text for text, (label, _) in license_scan.NOTICES.items() if label == "mit")
    texts = {
        1: "Released under the MIT License. The mit-license, (MIT)\nLicense!",
        2: "mit mit license apache license gnu general public license version 3",
        3: f"x y {mit.upper()} z",
        4: f"x {mit.replace('obtaining', 'getting hold of')} z",
        5: f"{mit[:90]} and nothing more",
        6: None, 7: "", 8: "cc", 9: "by cc BY-NC 4.0", 10: "submit license", 11: "éclat mit licensé", 12: "mit",
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(2)
    found = {r["doc_id"]: r for r in license_scan.find_licenses(rows).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        places = [
            (label, start)
            for start in range(len(words))
            for name, label in license_scan.NAMES.items()
            if words[start : start + len(name.split())] == name.split()
        ]
        assert found[i]["n_words"] == len(words)
        assert sorted((p["label"], p["start"]) for p in found[i]["places"] if p["template"] in license_scan.NAMES) == sorted(places)
    quoted = {i: [(p["label"], p["start"]) for p in found[i]["places"] if p["template"] not in license_scan.NAMES] for i in (3, 4, 5)}
    assert quoted[3] == [("mit", 2)] and quoted[5] == []
    ((label, start),) = quoted[4]
    assert label == "mit" and 1 <= start <= 1 + license_scan.SLACK


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    aligned = stored(alignment.align_documents(empty, _tokenizers), "test-empty")
    for result in (collapse_runs(empty), license_scan.find_licenses(empty), alignment.rate_links(aligned, 32000)):
        assert result.count() == 0
    assert collapse_runs(empty.select("doc_id", F.lit("a").alias("text"))).count() == 0
