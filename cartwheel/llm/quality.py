"""Quality grades of documents by ordinal regression on hashed text.

Raters order documents into grades. One weight vector, shared by all grades, gives a text
its score s; ordered thresholds t turn it into probabilities: P(grade <= j) = sigmoid(t_j - s).
The expected grade ranks documents, and P(grade >= g) selects them.

The features are hashed: which words a text has, the share of its words that have a certain
shape (letters as ``a`` or ``A``, punctuation as it is), and the share that repeat the word before.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.pieces import PieceCache
from cartwheel.llm.tables import map_batches, slices, table, texts_by_id

#: Labelled documents that a model is fitted on, at most; the choice follows a hash of their ids.
SAMPLE_ROWS = 20_000
BUCKETS = 1 << 18
#: Weight of a share (0 to 1) beside a word's presence (1).
SHARE = 10.0
#: Strength of the penalty that keeps weights of uninformative words at zero.
SPARSITY = 4.0
EPOCHS, BATCH = 6, 128

_UPPER, _LETTERS = re.compile(r"[^\W\d_]*[A-ZÀ-Þ]{2}[^\W\d_]*"), re.compile(r"[^\W_]+")


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % BUCKETS


def _shape(word: str) -> int:
    return _bucket("shape " + _LETTERS.sub("a", _UPPER.sub("A", word))[:8])


_REPEATS = _bucket("repeats the word before")


def features(text: str) -> tuple[list[int], list[float]]:
    """Buckets and values of a text."""
    words = text.split()
    if not words:
        return [], []
    present = [_bucket(word) for word in set(words)]
    shapes = Counter(map(_shape, words))
    share = SHARE / len(words)
    return ([*present, *shapes, _REPEATS],
            [1.0] * len(present) + [n * share for n in shapes.values()] + [share * sum(map(eq, words, words[1:]))])


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def at_most(self, scores: np.ndarray) -> np.ndarray:
        """P(grade <= j) for each score and each grade but the highest."""
        return 1 / (1 + np.exp(-np.clip(self.thresholds[None, :] - scores[:, None], -40, 40)))


def fit(buckets: pa.ListArray, values: pa.ListArray, known: np.ndarray, grades: int) -> OrdinalModel:
    """Fit weights with follow-the-regularised-leader steps, which leave most of them at exactly zero.

    ``buckets`` and ``values`` hold the features of each document, ``known`` its grade.
    """
    rng = np.random.default_rng(7)
    pull, spread, weights = np.zeros(BUCKETS), np.zeros(BUCKETS), np.zeros(BUCKETS)
    ends = np.cumsum([0, *buckets.value_lengths().to_numpy()])
    all_buckets, all_values = buckets.flatten().to_numpy(), values.flatten().to_numpy()
    share = np.clip([np.mean(known <= j) for j in range(grades - 1)], 0.01, 0.99)
    thresholds = np.maximum.accumulate(np.log(share / (1 - share)) + 1e-3 * np.arange(grades - 1))
    moved = np.full(grades - 1, 1.0)
    for _ in range(EPOCHS):
        order = rng.permutation(len(known))
        for start in range(0, len(known), BATCH):
            batch = order[start:start + BATCH]
            own = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in batch])
            doc = np.repeat(np.arange(len(batch)), ends[batch + 1] - ends[batch])
            bucket, value, grade = all_buckets[own], all_values[own], known[batch]
            score = np.bincount(doc, value * weights[bucket], len(batch))
            edge = np.hstack([np.zeros((len(batch), 1)), OrdinalModel(weights, thresholds).at_most(score),
                              np.ones((len(batch), 1))])
            low, high = edge[np.arange(len(batch)), grade], edge[np.arange(len(batch)), grade + 1]
            mass = np.maximum(high - low, 1e-9)
            slope = 1 - low - high  # of the loss by the score

            used, at = np.unique(bucket, return_inverse=True)
            step = np.bincount(at, slope[doc] * value, len(used))
            grown = np.sqrt(spread[used] + step ** 2) - np.sqrt(spread[used])
            pull[used] += step - grown / 0.1 * weights[used]
            spread[used] += step ** 2
            weights[used] = np.where(
                np.abs(pull[used]) <= SPARSITY, 0,
                -(pull[used] - np.sign(pull[used]) * SPARSITY) / ((1 + np.sqrt(spread[used])) / 0.1))

            for j in range(grades - 1):
                p = edge[:, j + 1]
                by_threshold = np.sum(p * (1 - p) / mass * ((grade == j + 1) * 1.0 - (grade == j)))
                moved[j] += by_threshold ** 2
                thresholds[j] -= 0.1 * by_threshold / np.sqrt(moved[j])
            thresholds = np.maximum.accumulate(thresholds + 1e-6 * np.arange(grades - 1))
    return OrdinalModel(weights.astype(np.float32), thresholds)


def train(docs: DataFrame, ratings: DataFrame, grades: int, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel | None:
    """Fit a model on at most ``sample_rows`` rated documents; None if there are none.

    ``ratings`` has ``doc_id`` and ``grade`` (0 to ``grades`` - 1); other grades and nulls are left out.
    """
    sample = (ratings.where(F.col("grade").between(0, grades - 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("grade").cast("long").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample_rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [features(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.list_(pa.int32())), pa.array([f[1] for f in found], pa.list_(pa.float32())),
                 batch.column("grade"), batch.column("doc_id")], names=["buckets", "shares", "grade", "doc_id"])

    rated = texts_by_id(docs).join(F.broadcast(sample), "doc_id").select("text", "grade", "doc_id")
    found = map_batches(rated, extract, "buckets array<int>, shares array<float>, grade long, doc_id long").toArrow()
    found = found.take(pc.sort_indices(found["doc_id"]))  # the same order each time gives the same model
    if not found.num_rows:
        return None
    buckets, values, known = (found.column(i).combine_chunks() for i in range(3))
    return fit(buckets, values, known.to_numpy(), grades)


def grade(docs: DataFrame, model: OrdinalModel | None, wanted: int, least: float = 0.5) -> DataFrame:
    """Grade all documents and select those that reach grade ``wanted`` with probability ``least``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or empty text has a
    score of 0. Repeated rows are graded once each; an empty table gives no rows. Without a model
    the grades are null and every document is kept.

    Returns doc_id, expected_grade, p_wanted and kept.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    if model is None:
        unknown = F.lit(None).cast("double")
        return docs.select("doc_id", unknown.alias("expected_grade"), unknown.alias("p_wanted"), F.lit(True).alias("kept"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.weights.tolist()
        present = PieceCache(lambda word: weights[_bucket(word)])
        shape = PieceCache(lambda word: weights[_shape(word)])

        def score(text: str) -> float:
            words = text.split()
            if not words:
                return 0.0
            shares = sum(map(shape.__getitem__, words)) + weights[_REPEATS] * sum(map(eq, words, words[1:]))
            return sum(map(present.__getitem__, set(words))) + SHARE * shares / len(words)

        for batch in slices(batches):
            at_most = shared.value.at_most(np.array([score(text) for text in batch.column(1).to_pylist()]))
            p_wanted = 1 - at_most[:, wanted - 1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((1 - at_most).sum(axis=1)), pa.array(p_wanted),
                                              pa.array(p_wanted >= least)],
                                             names=["doc_id", "expected_grade", "p_wanted", "kept"])

    return map_batches(texts_by_id(docs), score_texts,
                       f"doc_id {kind}, expected_grade double, p_wanted double, kept boolean")


def ratings_of(labels: DataFrame) -> DataFrame:
    """Grades of the ``labels`` table: 0 junk, 1 well written but toxic, 2 good."""
    return labels.select("doc_id", F.expr("CASE WHEN quality = 0 THEN 0 WHEN quality = 1 THEN 2 - toxic END").alias("grade"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document by a model fitted on the labelled ones, and keep the good."""
    docs = table(spark, folder, "documents")
    return grade(docs, train(docs, ratings_of(table(spark, folder, "labels")), grades=3), wanted=2)
