"""Document operators against brute-force versions, on small rows made up here."""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import time
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlake.llm import language_id, language_model, near_dedup, neighbours, packing, pieces, quality, repeats, secret_scan
from ledgerlake.llm.exact_dedup import DigestIndex
from ledgerlake.llm.hilbert import hilbert_keys
from ledgerlake.llm.near_dedup import near_duplicates
from ledgerlake.llm.storage import scratch_path, stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id bigint, text string, keep_id string, digest string, hashes string"


def _texts() -> dict[int, str | None]:
    """Prose of made-up words, with copies, near copies, shared passages and odd texts."""
    rng = random.Random(7)
    words = ["".join(rng.choice(["la", "to", "mi", "ré", "ka"]) for _ in range(rng.randint(1, 4))) for _ in range(300)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    texts: dict[int, str | None] = {i: prose(rng.randint(1, 120)) for i in range(40)}
    passage = prose(30)
    for i in range(40, 50):
        texts[i] = f"{prose(25)}\n{passage} {prose(20)}"
    base = prose(100).split(" ")
    for i in range(50, 70):
        changed = list(base)
        changed[rng.randrange(100)] = "changed"
        texts[i] = " ".join(changed)
    texts |= {70: None, 71: "", 72: " \t\n", 73: texts[3], 74: texts[3].upper(), 75: "one", 76: "ha " * 60, 77: "ha " * 90}
    texts |= {78: "x" * 5000, 79: prose(6000), 80: "日本語 ▁ é 🙂 a", 81: "<|endoftext|> a-b. c,", 82: "1 2 3"}
    return texts


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "clash", "clash", "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_copies_and_second_batch(spark, documents, texts, empty):
    index = DigestIndex(spark, "test_digests", scratch_path(spark, "index"), buckets=4)
    found = {r["doc_id"]: r for r in index.add(documents).collect()}
    groups: dict[str, list[int]] = {}
    for i, t in texts.items():
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            r = found[i]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (max(ids), len(ids), i == max(ids))
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    again = index.add(documents.withColumn("doc_id", F.col("doc_id") + 1000))
    assert again.filter("kept").count() == 0
    assert index.read().count() == len(groups)
    assert index.add(empty).count() == 0


def test_pipeline_keeps_one_row_of_each_text(spark):
    def prose(word: str) -> str:
        return " ".join(f"{word}{i}" for i in range(40))

    rows = [(None, prose("a")), (None, prose("b")), (None, prose("b")), (1, prose("c")), (1, prose("c")), (1, prose("d"))]
    rows += [(2, prose("e")), (3, prose("e")), (None, prose("e"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    expected = [(None, prose("a")), (None, prose("b")), (1, prose("c")), (1, prose("d"))]
    for stage, stays in ((corpus_pipeline.drop_exact_copies, 3), (corpus_pipeline.drop_near_copies, 2)):
        found = sorted(map(tuple, stage(spark, docs, "").collect()), key=lambda r: r[1])
        assert found == [*expected, (stays, prose("e"))]


def _components(texts: dict[int, str | None], width: int) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        w = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(len(w) - width + 1, min(len(w), 1)))}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                similar = sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
                if similar and group[a] < group[b]:
                    group[b] = group[a]
                    changed = True
    return group


def test_near_copies_match_all_pairs(documents, texts, empty):
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(documents, shingle_words=4).collect()}
    assert found == _components(texts, 4)
    assert near_duplicates(empty).count() == 0


def test_long_lists_are_compared_whole_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 1500)
    rng = random.Random(3)
    base = [rng.getrandbits(60) for _ in range(60)]
    # Made-up near copies of one set, each changed in its own places.
    sets = [{rng.getrandbits(60) if rng.random() < 0.07 else x for x in base} for _ in range(120)]
    keys, components = [b"%03d" % i for i in range(120)], [b"%03d" % (i // 2) for i in range(120)]
    lists = [(1 + i % 2, keys[i], components[i], len(s)) for i, s in enumerate(sets)]
    links = near_dedup._similar_across(
        spark.createDataFrame(lists, "run bigint, set_key binary, component binary, n_shingles bigint"),
        spark.createDataFrame(list(zip(keys, map(sorted, sets))), "set_key binary, hashes array<bigint>"),
        80,
    ).collect()
    expected = {
        frozenset((keys[a], keys[b]))
        for a in range(120)
        for b in range(a % 2, a, 2)
        if components[a] != components[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    assert 0 < len(expected) < 3000
    assert {frozenset((bytes(r["a"]), bytes(r["b"]))) for r in links} == expected


def test_repeats_match_brute_force(documents, texts, empty):
    seen, found = set(), {r["doc_id"]: r for r in repeats.remove_repeats(documents).collect()}
    for i in sorted(texts):
        words = WORD.findall(texts[i] or "")
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone[k : k + 20] = [True] * 20
            seen.add(window)
        assert found[i]["text"] == " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(words), sum(gone))
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_row_is_no_copy_of_itself(spark):
    rows = spark.createDataFrame([(1, " ".join(map(str, range(30))))] * 2, "doc_id bigint, text string")
    assert [r["n_removed"] for r in repeats.remove_repeats(rows).collect()] == [0, 0]


def test_windows_with_equal_polynomial_hashes_stay(spark):
    # Two made-up words that every polynomial hash modulo a power of two confuses.
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    rest = " ".join(map(str, range(19)))
    rows = [(1, f"{rest} {one}"), (2, f"{rest} {other}"), (3, f"{rest} {other}")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {1: 0, 2: 0, 3: 20}


def _confusable_words() -> tuple[str, str]:
    """Two made-up words that every polynomial hash modulo a power of two confuses."""
    one = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    return one, one.translate(str.maketrans("ab", "ba"))


def test_patterned_words_are_told_apart(spark):
    one, other = _confusable_words()
    rows = spark.createDataFrame([(1, one), (2, other)], "doc_id bigint, text string").coalesce(1)
    encoded = pieces.encode_documents(rows, _tokenizer("piece_bpe_32k.model")).collect()
    assert {r["doc_id"]: r["decoded"] for r in encoded} == {1: one, 2: other}
    tokens = packing.token_pieces(rows, _tokenizer("word_bpe_49k.json"), 2).collect()
    assert len({r["ids"] for r in tokens}) == 2
    assert near_duplicates(rows).filter("kept").count() == 2
    scored = language_model.score_documents(rows, F.col("doc_id") == 2).collect()
    # The second word is unknown; its end is the only token met in training.
    assert {r["doc_id"]: r["n_known"] for r in scored} == {1: 2, 2: 1}
    known = {r["doc_id"]: r["base_score"] for r in scored}
    assert known[2] == pytest.approx(math.log10(1 / 5) + math.log10(2 / 5))


def test_near_copy_without_an_id_is_linked(spark):
    words = [f"w{i}" for i in range(200)]
    rows = [(None, " ".join(words)), (7, " ".join([*words[:-1], "x"])), (9, "something else")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"] is None, r["component_id"]) for r in found) == [(False, 7), (False, 9), (True, 7)]


def test_long_repeats_with_edges_match_brute_force(spark):
    rng = random.Random(5)
    passage, texts = [f"p{i}" for i in range(90)], {}
    for i in range(60):
        part = passage[rng.randint(0, 40) : rng.randint(50, 90)]
        texts[i] = " ".join([f"a{rng.randrange(50)}" for _ in range(rng.randint(0, 30))] + part + [f"b{i}"] * rng.randint(0, 30))
    seen, found = set(), {r["doc_id"]: r["text"] for r in repeats.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()}
    for i, text in texts.items():
        words, gone = text.split(), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        assert found[i] == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_pieces_match_the_library(documents, texts, empty):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=_tokenizer("piece_bpe_32k.model"))
    for r in pieces.encode_documents(documents, _tokenizer("piece_bpe_32k.model")).collect():
        ids = library.encode(texts[r["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == library.decode(ids)
    assert pieces.encode_documents(empty, _tokenizer("piece_bpe_32k.model")).count() == 0


def test_packing_loses_no_token(documents, texts, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_tokenizer("word_bpe_49k.json"))
    longest = 512
    found = packing.token_pieces(documents, _tokenizer("word_bpe_49k.json"), 2, longest).cache()
    whole: dict[int, list[int]] = {}
    for r in found.orderBy("doc_id", "start").collect():
        whole.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert whole == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    rows = packing.place_pieces(found.drop("ids"), longest).orderBy("sequence_id", "offset").collect()
    filled: Counter = Counter()
    for r in rows:
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= longest and len(rows) == found.count()
    assert len(filled) <= 1.1 * sum(filled.values()) / longest + 1
    assert packing.training_sequences(empty, _tokenizer("word_bpe_49k.json"), 2).count() == 0


def test_secrets_match_plain_patterns(spark):
    # Made-up credentials for this test.
    rows = [
        (1, "Password: hunter2hunter2 é token=short secret = 'abcdefgh12'"),
        (2, "key AKIA" + "A1B2" * 3 + " and " + "0f" * 20 + " AKIAAKIA1"),
        (3, None),
        (4, "no secrets, only a toKen=abcdefghijk and password=token:abcdefgh"),
        (5, "api_key:abcdefgh APIKEY=\"12345678\" " + "ab12" * 8),
    ]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string"), secret_scan.BASE_RULES)
    for r in found.collect():
        text, expected = dict(rows)[r["doc_id"]] or "", []
        for order, rule in enumerate(secret_scan.BASE_RULES):
            hits = [m for m in rule.compiled().finditer(text) if len(m[rule.group]) >= rule.shortest]
            expected += [(m.start(), order, rule.kind, m.end()) for m in hits]
        assert [(s["kind"], s["start"], s["end"]) for s in r["spans"]] == [(k, a, b) for a, _, k, b in sorted(expected)]
    masked = {r["doc_id"]: r["text"] for r in secret_scan.mask_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert masked[3] is None and "hunter2" not in masked[1] and "0f0f" not in masked[2]


def test_long_runs_of_letters_take_no_square_time():
    scanner = secret_scan.Scanner(secret_scan.FURTHER_RULES)
    # A made-up login for this test, after a run that could all be its scheme.
    text = "a" * 1_000_000 + " :// " + "x" * 1_000_000 + "https://me:word@host.example"
    started = time.monotonic()
    assert [end for _, _, end in scanner.spans([text])[0]] == [len(text)]
    assert time.monotonic() - started < 20


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]+") == ()
    assert secret_scan.trigram_query("ab?cd") == ((frozenset({frozenset({"abc", "bcd"}), frozenset({"acd"})})),)


def test_quality_tells_held_out_documents_apart(spark):
    rng = random.Random(3)
    kinds = {0: ["stupid", "idiot"], 1: ["###", "$$$"], 2: ["fine", "words"]}
    rows = [
        (i, " ".join([rng.choice(kinds[i % 3])] + [rng.choice(["a", "of", "tree", "house"]) for _ in range(20)]), i % 3)
        for i in range(300)
    ]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, grade int")
    model = quality.train(table.drop("grade").filter("doc_id < 200"), table.select("doc_id", "grade"))
    assert (np.diff(model.thresholds) >= 0).all()
    right = quality.score(table.filter("doc_id >= 200"), model, 2).filter("kept = (doc_id % 3 = 2)").count()
    assert right >= 95
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id bigint, text string")
    assert quality.score(odd, quality.train(odd, table.select("doc_id", "grade").limit(0)), 1).count() == 2


def test_language_of_held_out_documents(spark):
    rng = random.Random(5)
    syllables = {"aa": ["tha", "ing", "ed", "er"], "bb": ["eau", "que", "ion", "er"]}

    def word(lang: str) -> str:
        return "".join(rng.choice(syllables[lang]) for _ in range(3))

    rows = [(i, " ".join(word(x) for _ in range(30)), x) for i in range(60) for x in ["aa" if i % 2 else "bb"]]
    rows += [(60, None, None), (61, "12 !", "aa"), (62, "", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    vocabulary = [*"abcdefghijklmnopqrstuvwxyz", "th", "ing", "eau", "que", "ion", "er", "ed"]
    model = language_id.train(table.filter("doc_id < 40"), vocabulary)
    found = {r["doc_id"]: r for r in language_id.identify(table, model).collect()}
    assert all(found[i]["lang_pred"] == ("aa" if i % 2 else "bb") for i in range(40, 60))
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (60, 61, 62)] == [("und", 0.0)] * 3


def test_all_segmentations_count():
    chances = {"a": 0.2, "b": 0.1, "ab": 0.3, "ba": 0.1, "aba": 0.05, "é": 0.2}
    unknown = 1e-7

    def brute_force(word: str) -> float:
        if not word:
            return 1.0
        ways = sum(chance * brute_force(word[len(piece) :]) for piece, chance in chances.items() if word.startswith(piece))
        return ways if word[0] in chances else unknown * brute_force(word[1:])

    words = ["a", "abab", "bxa", "éab", "ababababab", "🙂ba"]
    lattice = language_id.Lattice(words, language_id.Vocabulary(list(chances)))
    found = np.exp(lattice.log_chances(np.array([[*chances.values(), unknown]]).T))[:, 0]
    assert found == pytest.approx([*map(brute_force, words)])


def test_pieces_reach_across_the_parts_of_long_words():
    chances = {"a": 0.2, "b": 0.1, "ab": 0.3, "ba": 0.1, "aba": 0.05, "babab": 0.2}
    pieces, values = list(chances), np.array([*chances.values(), 1e-7])
    random.seed(6)
    words = ["".join(random.choices("abx", [9, 9, 1], k=n)) for n in (5, 31, 32, 33, 64, 65, 200, 3000)]
    times = np.arange(1.0, len(words) + 1)
    logs, uses = [], np.zeros(len(values))
    for word, n in zip(words, times, strict=True):
        # One piece after the other, forward and backward, in logarithms.
        arcs = [
            (i, i + len(p), k) for i in range(len(word)) for k, p in enumerate(pieces) if word.startswith(p, i)
        ] + [(i, i + 1, len(pieces)) for i, c in enumerate(word) if c not in chances]
        there, back = np.full(len(word) + 1, -np.inf), np.full(len(word) + 1, -np.inf)
        there[0] = back[-1] = 0
        for i, j, k in sorted(arcs):
            there[j] = np.logaddexp(there[j], there[i] + np.log(values[k]))
        for i, j, k in sorted(arcs, reverse=True):
            back[i] = np.logaddexp(back[i], back[j] + np.log(values[k]))
        logs.append(there[-1])
        for i, j, k in arcs:
            uses[k] += n * np.exp(there[i] + np.log(values[k]) + back[j] - there[-1])
    lattice = language_id.Lattice(words, language_id.Vocabulary(pieces))
    assert lattice.log_chances(values[:, None])[:, 0] == pytest.approx(logs)
    assert lattice.expected_uses(values, times) == pytest.approx(uses)


def test_context_tree_learns(documents, texts, empty):
    scored = {r["doc_id"]: r for r in language_model.score_documents(documents, F.col("doc_id") % 5 == 2).collect()}
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), ""] for i, t in texts.items()}
    known = Counter(w for i, x in tokens.items() if i % 5 != 2 for w in x)
    size = sum(known.values()) + len(known) + 1
    for i, x in tokens.items():
        assert scored[i]["n_known"] == sum(known[w] > 0 for w in x)
        assert scored[i]["base_score"] == pytest.approx(sum(np.log10((known[w] + 1) / size) for w in x))
    assert scored[42]["bits_per_byte"] < 4
    assert language_model.score_documents(empty, F.lit(False)).count() == 0


def _tree_score(training: list[bytes], text: bytes) -> float:
    """log10 probability of ``text`` by context-tree weighting, one decision after another."""
    depth, counts, children = 6, {}, {}

    def spell(t: bytes) -> list[tuple[bytes, str]]:
        return [(t[i - depth : i], f"{t[i]:08b}") for i in range(depth, len(t))]

    for context, bits in (x for t in training for x in spell(b" " * depth + t)):
        for k in range(8):
            for d in range(depth + 1):
                node = (context[depth - d :], bits[:k])
                counts.setdefault(node, [0, 0])[int(bits[k])] += 1
                if d:
                    children.setdefault((node[0][1:], node[1]), set()).add(node)

    def own(node) -> float:
        a, b = counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @functools.cache
    def weight(node) -> float:
        if len(node[0]) == depth:
            return own(node)
        return np.logaddexp(own(node), sum(map(weight, children[node]))) - math.log(2)

    total = 0.0
    for context, bits in spell(b" " * depth + text):
        for k in range(8):
            mixed, left, last = 0.0, 1.0, 0.5
            for node in ((context[depth - d :], bits[:k]) for d in range(depth + 1)):
                if node in counts:
                    last = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
                    stay = math.exp(own(node) - math.log(2) - weight(node))
                    mixed, left = mixed + left * stay * last, left * (1 - stay)
            one = mixed + left * last
            total += math.log10(one if bits[k] == "1" else 1 - one)
    return total


def test_context_tree_matches_plain_version(documents, texts):
    small = {i: t for i, t in texts.items() if i < 20 or 70 <= i < 78 or i in (80, 82)}
    scored = language_model.score_documents(documents.filter(F.col("doc_id").isin(list(small))), F.col("doc_id") % 5 == 2)
    spelled = {i: "".join(w + " " for w in WORD.findall((t or "").translate(LOWER))).encode() + b"\0" for i, t in small.items()}
    training = [t for i, t in spelled.items() if i % 5 != 2]
    found = {r["doc_id"]: r["score"] for r in scored.collect()}
    for i in (2, 3, 7, 12, 70, 72, 77, 80, 82):
        assert found[i] == pytest.approx(_tree_score(training, spelled[i]), rel=1e-5)


def test_chances_of_all_bytes_add_up_to_one(spark):
    codes = np.arange(256, dtype=np.uint64) | np.uint64(int.from_bytes(b"abcdef", "big") << 8)
    times = np.random.default_rng(1).integers(0, 9, 256)
    columns = "chunk bigint, branches int, codes binary, times binary"
    rows = [(0, 0, language_model._packed(codes), language_model._packed(times))]
    scores = language_model.score_grams(spark.createDataFrame(rows, columns)).first()["scores"]
    scores = np.frombuffer(scores, np.uint8).reshape(4, 256).T.copy().view(np.float32)
    assert (10.0 ** scores.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_rare_contexts_count(spark):
    rows = [(i, "the same common words again " * 300) for i in range(100)]
    rows += [(100, "zqxjkvp"), (101, "zqxjkvp"), (102, "zqxjkvp"), (103, "zpvkjxq")]
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") > 101)
    found = {r["doc_id"]: r["score"] for r in scored.filter("doc_id > 101").collect()}
    assert found[102] > found[103] + 3


def test_earlier_words_condition_later_ones(spark):
    rows = [(i, "red apple blue stone " * 20) for i in range(10)] + [(10, "red apple blue stone"), (11, "red stone blue apple")]
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") > 9)
    found = {r["doc_id"]: r["score"] for r in scored.filter("doc_id > 9").collect()}
    assert found[10] > found[11] + 1


def test_hilbert_steps_are_single():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 8))
    vectors[10:40] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 300, 10):
        score = (unit @ unit[q]).round(12)
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        assert [r["vec_id"] for r in found if r["query_id"] == q] == order


def test_vectors_of_equal_length_are_compared(spark):
    rows = [(i, [float(i % 5 + 1), float(i), 1.0]) for i in range(20)] + [(i, [1.0, float(i)]) for i in range(20, 24)] + [(30, [1.0] * 9)]
    table = spark.createDataFrame([(*r, 0) for r in rows * 2], "vec_id bigint, embedding array<double>, size int")
    found = neighbours.nearest(table, F.lit(True)).collect()
    for query, vector in rows:
        near = [(-np.dot(v, vector) / np.linalg.norm(v) / np.linalg.norm(vector), i) for i, v in rows if len(v) == len(vector) and i != query]
        mine = sorted((r["rank"], r["vec_id"]) for r in found if r["query_id"] == query)
        assert [i for _, i in mine] == [i for _, i in sorted((round(s, 12), i) for s, i in near)[:5]]
    assert neighbours.nearest(table.limit(0), F.lit(True)).isEmpty()


def test_storing_a_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    counts = stored(spark.range(10_000).groupBy(F.col("id") % 5_000).count(), "counts")
    deadline = time.monotonic() + 20
    while disk.getAllFiles().size() > before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert disk.getAllFiles().size() <= before
    assert counts.count() == 5_000


def test_scored_texts_lie_in_well_compressed_files(spark, monkeypatch):
    written = {}

    def watch(df, label, **options):
        written[label] = stored(df, label, **options)
        return written[label]

    monkeypatch.setattr(language_model, "stored", watch)
    documents = spark.createDataFrame([(1, "to be or not to be"), (2, "to see")], "doc_id bigint, text string")
    assert language_model.score_documents(documents, F.col("doc_id") == 2).count() == 2
    files = written["text-chunks"].inputFiles()
    assert files and all(".zstd." in name for name in files)
