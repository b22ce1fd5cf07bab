"""Document quality as an ordinal grade, by cumulative-link regression on hashed text.

One weight per hashed feature gives each text a score; ordered thresholds cut
the score into grades.  The features are the distinct words of a text and the
shapes of their ends (letters by case, digits, other signs as they are), and
how varied its words are, so both what a text says and how it is set count.  A
model has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import find_words, sequence_hashes, text_slices, word_hashes

FEATURE_BITS = 18
SHAPE_BYTES = 3
TRAINING_DOCUMENTS = 10_000

_CLASS = np.arange(1, 257, dtype=np.uint64)
_CLASS[48:58] = 48
_CLASS[65:91] = 65
_CLASS[97:123] = 97
_CLASS[128:] = 97


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the ordered thresholds between grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For each score, the probability that the grade lies above each threshold."""
        return _sigmoid(scores[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def text_features(column: pa.Array | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """The distinct features of each text."""
    for part in text_slices(column):
        words = find_words(part)
        ends = sequence_hashes(_CLASS[part.data], np.maximum(words.ends - SHAPE_BYTES, words.starts), words.ends)
        both = np.stack([word_hashes(part, words, lower_case=True), ends], axis=1) >> np.uint64(64 - FEATURE_BITS)
        for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            distinct = np.unique(both[first:end])
            variety = np.array([10 * len(distinct) // (2 * (end - first))] if end > first else [], np.int64)
            yield np.union1d(distinct.astype(np.int64), variety)


def fit(features: list[np.ndarray], grades: np.ndarray, steps: int = 120, rate: float = 0.03, decay: float = 5e-4):
    """Fit by gradient steps on the likelihood; small weights are shrunk to zero."""
    texts = np.repeat(np.arange(len(features)), [len(x) for x in features])
    columns = np.concatenate([*features, np.zeros(0, np.int64)])
    top = int(grades.max(initial=1))
    shares = np.array([(grades > j).mean() if len(grades) else 0.5 for j in range(top)])
    shares = np.clip(shares, 1e-3, 1 - 1e-3)
    parameters = np.concatenate([np.zeros(1 << FEATURE_BITS), -np.log(shares / (1 - shares))])
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1 if len(grades) else 1):
        weights, thresholds = parameters[:-top], parameters[-top:]
        scores = np.bincount(texts, weights[columns], len(grades))
        above = np.ones((len(grades), top + 2))
        above[:, 1:-1], above[:, -1] = _sigmoid(scores[:, None] - thresholds), 0
        a, b = above[rows, grades], above[rows, grades + 1]
        chance = np.maximum(a - b, 1e-9)
        slope = np.zeros((len(grades), top + 2))
        slope[rows, grades] -= a * (1 - a) / chance
        slope[rows, grades + 1] += b * (1 - b) / chance
        gradient = np.concatenate([np.bincount(columns, (1 - a - b)[texts], 1 << FEATURE_BITS), slope[:, 1:-1].sum(0)])
        gradient /= len(grades)
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        parameters += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-4)
        shrunk = np.abs(parameters[:-top]) - rate * decay / (np.sqrt(square[:-top] / (1 - 0.99**step)) + 1e-4)
        parameters[:-top] = np.sign(parameters[:-top]) * np.maximum(shrunk, 0)
        parameters[-top:] = np.maximum.accumulate(parameters[-top:] + np.arange(top) * 1e-6)
    return QualityModel(parameters[:-top].astype(np.float32), parameters[-top:].copy())


def train(documents: DataFrame, ratings: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit a model to ``ratings`` (doc_id, grade) of ``documents`` (doc_id, text).

    At most ``most`` rated documents are used, picked by a hash of their id.
    Ratings without id or grade are passed over.  Without any, all documents
    get even chances.
    """
    rated = ratings.select("doc_id", F.col("grade").cast("int")).dropna().dropDuplicates(["doc_id"])
    sample = F.broadcast(rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([x.astype(np.int32) for x in text_features(batch.column("text"))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("grade"), found], ["grade", "features"])

    texts = documents.select("doc_id", "text").join(sample, "doc_id").select("grade", "text")
    table = texts.mapInArrow(convert, "grade int, features array<int>").toArrow()
    features = [np.asarray(x.values, np.int64) for x in table.column("features")]
    return fit(features, np.asarray(table.column("grade"), np.int64))


def _graded(column: pa.Array, model: QualityModel, least_grade: int) -> tuple[np.ndarray, np.ndarray]:
    """The expected grade of each text and the chance that it is at least ``least_grade``."""
    above = model.above(np.array([model.weights[x].sum(dtype=float) for x in text_features(column)], float))
    return above.sum(axis=1), above[:, least_grade - 1]


def score(documents: DataFrame, model: QualityModel, least_grade: int, chance: float = 0.5) -> DataFrame:
    """Grade ``documents`` (doc_id, text), one row per input row.

    Returns doc_id, expected_grade, tail_probability (that the grade is at least
    ``least_grade``) and kept (whether that reaches ``chance``).  A NULL text
    counts as empty and is graded by the thresholds alone.  Other columns of
    ``documents`` are ignored.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected, tail = _graded(batch.column("text"), model, least_grade)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(expected), pa.array(tail), pa.array(tail >= chance)],
                ["doc_id", "expected_grade", "tail_probability", "kept"],
            )

    columns = documents.select(F.col("doc_id").cast("bigint"), "text")
    return columns.mapInArrow(convert, "doc_id bigint, expected_grade double, tail_probability double, kept boolean")


def select_documents(documents: DataFrame, model: QualityModel, least_grade: int, chance: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that ``score`` would keep, with all their columns."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_graded(batch.column("text"), model, least_grade)[1] >= chance))

    return documents.mapInArrow(convert, documents.schema)
