"""Jobs over a folder of document tables, one result row per document unless stated.

Each takes the session and the folder, and applies one operator to a whole
table.  Token ids, texts and spans are given as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    alignment,
    language_id,
    language_model,
    license_scan,
    neighbours,
    packing,
    pieces,
    quality,
    repeats,
    secret_scan,
)
from ledgerlake.llm.exact_dedup import DigestIndex
from ledgerlake.llm.near_dedup import near_duplicates
from ledgerlake.llm.storage import scratch_path, stored

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER, BYTE_RANKS = "byte_bpe_50k.json", "byte_bpe_50k.tiktoken"
END_ID = 2
GOOD = 2


def tokenizer_file(name: str) -> str:
    """The path of a public tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train on labelled documents: toxic ones have grade 0, other poor ones 1, good ones 2."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, GOOD)
    return quality.train(documents, labels.select("doc_id", grade.alias("grade")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade and chance to be good of every document, and whether it is kept."""
    documents = read_documents(spark, sf_dir)
    model = quality_model(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(documents, model, GOOD)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents against a new digest index: which of equal texts stays."""
    path = scratch_path(spark, "digest-index")
    index = DigestIndex(spark, path.rpartition("/")[2].replace("-", "_"), path)
    return index.add(read_documents(spark, sf_dir))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of secrets of each basic kind, a digest of their spans, and all spans."""
    base = [rule.kind for rule in secret_scan.BASE_RULES]
    found = secret_scan.find_secrets(read_documents(spark, sf_dir))

    def shown(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(shown(F.filter("spans", lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
        shown(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their place in training sequences, one row per piece."""
    return place_documents(read_documents(spark, sf_dir))


def place_documents(documents: DataFrame) -> DataFrame:
    """Tokenise ``documents`` and place the pieces in sequences; ids are given as a checksum."""
    pieces = packing.token_pieces(documents, tokenizer_file(WORD_TOKENIZER), END_ID)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.place_pieces(stored(pieces, "token-pieces"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their four-word shingles."""
    return near_duplicates(read_documents(spark, sf_dir), shingle_words=4)


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of piece ids of every document, and digests of the ids and of the text they decode to."""
    encoded = pieces.encode_documents(read_documents(spark, sf_dir), tokenizer_file(PIECE_MODEL))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _remainder(modulus: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def text_probability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """log10 probability of every text by a context tree and by single words; a seventh is held out."""
    return language_model.score_documents(read_documents(spark, sf_dir), _remainder(7) == 2)


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out of the training."""
    documents = read_documents(spark, sf_dir)
    held_out = _remainder(4) == 2
    vocabulary = pieces.PieceVocabulary.read(tokenizer_file(PIECE_MODEL))
    known = sorted({vocabulary.texts[i].strip(pieces.SPACE).lower() for i in vocabulary.usable} - {""})
    found = language_id.identify(documents, language_id.train(documents.filter(~held_out), known))
    return found.select("doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of each fiftieth one, nearest first."""
    return neighbours.nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier passage, and a digest of the rest."""
    kept = repeats.remove_repeats(read_documents(spark, sf_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token groups of every document under two tokenizers, and how common its links between ids are."""
    files = [tokenizer_file(name) for name in (BYTE_TOKENIZER, BYTE_RANKS, PIECE_MODEL)]
    second_size = len(alignment.piece_tokenizer(files[2])[0].tokens)

    def tokenizers() -> tuple:
        return alignment.byte_level_tokenizer(*files[:2]), alignment.piece_tokenizer(files[2])

    aligned = alignment.align_documents(read_documents(spark, sf_dir), tokenizers)
    # A link closes each group, so there are as many.
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    n_groups = (F.octet_length("links") / 4).cast("bigint")
    shown = stored(aligned.select("doc_id", "n_a", "n_b", n_groups.alias("n_groups"), digest.alias("groups_sha256"), "links"), "aligned-tokens")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return alignment.rate_links(shown, second_size).select(columns)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places where each document names a common licence, and all licences that it names or quotes."""
    found = license_scan.find_licenses(read_documents(spark, sf_dir))
    base = F.filter("places", lambda p: p["template"].isin(list(license_scan.COMMON_NAMES)))
    starts = F.transform(base, lambda p: p["start"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )
