"""Document quality as a score, by logistic regression on hashed word n-grams.

A text's features are its words, its pairs of neighbours, and both once more with
each word reduced to its shape (``Ab,`` for ``Hello,``), so that shouting, lists
and repetition are seen in words never met before. Features are hashed into a
fixed number of weights. These are trained one document after the other by
follow-the-regularised-leader updates, in which often seen features move less and
weak ones stay at zero. A score is one sparse dot product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from .language import held_out

#: Features are hashed to so many bits.
BITS = 18
#: The features of a text weigh so much in all, however long it is.
SCALE = 10.0
#: The score from which on a text counts as good.
GOOD = 0.3
#: Words remembered by a worker, each with its hashes.
REMEMBERED = 500_000
_SHAPES = bytes(ord("b") if code >= 128 or chr(code).islower() else ord("A") if chr(code).isupper() else
                ord("0") if chr(code).isdigit() else code for code in range(256))


class _Words(dict):
    """The hash of each word and that of its shape."""

    def __missing__(self, word: bytes) -> tuple[int, int]:
        if len(self) >= REMEMBERED:
            self.clear()
        shape = re.sub(rb"(.)\1+", rb"\1", word.translate(_SHAPES), flags=re.DOTALL)
        self[word] = found = xxhash.xxh3_64_intdigest(word), xxhash.xxh3_64_intdigest(shape, 1)
        return found


def _pairs(hashes: np.ndarray, also: np.ndarray | np.uint64 = np.uint64(0)) -> np.ndarray:
    return (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:] + also) * np.uint64(0xD6E8FEB86659FD93)


class TextFeatures:
    """Turns texts into the places of their features among the weights."""

    def __init__(self) -> None:
        self.known = _Words()

    def of(self, text: bytes) -> np.ndarray:
        """One place for each feature; those that occur twice are there twice."""
        found = [self.known[word] for word in text.split()]
        if not found:
            return np.empty(0, np.int64)
        words, shapes = np.array(found, np.uint64).T
        again = (words[1:] == words[:-1]).astype(np.uint64)
        every = np.concatenate((words, _pairs(words), shapes, _pairs(shapes, again)))
        return (every >> np.uint64(64 - BITS)).astype(np.int64)


class QualityModel:
    """Weights trained by follow-the-regularised-leader updates."""

    def __init__(self, rate: float = 1.0, l1: float = 0.001, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        # The last place is the bias.
        self.pull, self.squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
        self.weights = np.zeros((1 << BITS) + 1, np.float32)

    def _current(self, places: np.ndarray | slice) -> np.ndarray:
        pull = self.pull[places]
        left = np.sign(pull) * self.l1 - pull
        return np.where(np.abs(pull) <= self.l1, 0.0, left / ((1 + np.sqrt(self.squares[places])) / self.rate + self.l2))

    def train(self, texts: list[np.ndarray], labels: list[int], epochs: int = 8, seed: int = 1) -> None:
        """Learn from the features of ``texts``, in a new order each time."""
        rows = []
        for features in texts:
            places, counts = np.unique(features, return_counts=True)
            rows.append((np.append(places, 1 << BITS), np.append(counts * (SCALE / max(1, len(features))), 1.0)))
        draw = np.random.default_rng(seed)
        for _ in range(epochs):
            for i in draw.permutation(len(rows)):
                places, values = rows[i]
                weights = self._current(places)
                slope = (1 / (1 + np.exp(-np.clip(weights @ values, -35, 35))) - labels[i]) * values
                squares = self.squares[places]
                self.pull[places] += slope - (np.sqrt(squares + slope * slope) - np.sqrt(squares)) / self.rate * weights
                self.squares[places] = squares + slope * slope
        self.weights = self._current(slice(None)).astype(np.float32)

    def score(self, features: np.ndarray) -> float:
        """The probability that a text with ``features`` is good."""
        total = float(self.weights[features].sum(dtype=np.float64)) * SCALE / max(1, len(features)) + float(self.weights[-1])
        return 1 / (1 + float(np.exp(-np.clip(total, -35, 35))))


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> QualityModel:
    """A model of ``labels.quality`` (1 good, 0 bad).

    It learns from up to ``sample`` labelled documents, drawn by a hash of their
    ids; those held out, null labels and null texts teach nothing. Their ids are
    drawn first, so only their texts are fetched. Without any, all texts score
    one half.
    """
    drawn = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
                   .select(F.col("doc_id").cast("long").alias("labelled"), F.col("quality").cast("int").alias("good"))
                   .orderBy(F.xxhash64("labelled"), "labelled", "good").limit(sample))
    texts = (docs.where(F.col("text").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                 .join(F.broadcast(drawn), F.col("doc_id") == F.col("labelled")).select("doc_id", "good", "text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = TextFeatures()
        for batch in batches:
            found = [features.of(text.as_py().encode()).astype(np.int32) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([row.tobytes() for row in found], pa.binary())],
                                             ["doc_id", "good", "features"])

    rows = texts.mapInArrow(read, "doc_id long, good int, features binary").collect()
    rows.sort()  # so that tasks ending in another order change nothing
    model = QualityModel()
    if rows:
        model.train([np.frombuffer(row["features"], np.int32) for row in rows], [row["good"] for row in rows])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row, judged by its whole text alone. A null text
    counts as empty, and an empty one gets the score of the bias."""
    weights = model.weights

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, own = TextFeatures(), QualityModel()
        own.weights = weights
        for batch in batches:
            scores = [own.score(features.of((text.as_py() or "").encode())) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, "doc_id long, score double")


def predict_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Train on the labelled documents not held out, then score all.

    Columns: doc_id, held_out, score and predicted (1 from a score of ``GOOD``).
    """
    return score_quality(docs, train_quality(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
