"""Language identification by a convolutional network over bytes.

Filters of several widths slide over the UTF-8 bytes of a window, the strongest
response of each is kept, and a softmax layer turns these into probabilities.
The network is trained in numpy on windows from labelled documents. A text is
cut into windows of fixed length that overlap by the widest filter, all of them
are judged, and their probabilities are averaged.

The response of a filter to bytes is a sum of table rows, one for each of its
places; two places are looked up at once in a table of byte pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

#: Bytes in a window, widths of the filters, and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 16
#: Windows judged at once.
GROUP = 64
#: The language of texts without a letter.
UNKNOWN = "und"


class ByteNetwork:
    """The weights of the network and how to train and apply them."""

    def __init__(self, languages: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.languages, self.draw = languages, draw
        self.filters = [draw.normal(0, 0.3, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        for taps in self.filters:
            taps[:, 0] = -1.0  # zero is the filling behind a text
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.dense = draw.normal(0, 0.1, (len(self.bias), len(languages))).astype(np.float32)
        self.offset = np.zeros(len(languages), np.float32)
        self.tables: list[list[np.ndarray]] = []

    def prepare(self) -> None:
        """Set up the tables of byte pairs from the filters."""
        self.tables = [[(taps[k][:, None] + taps[k + 1]).reshape(1 << 16, FILTERS) if k + 1 < len(taps) else taps[k]
                        for k in range(0, len(taps), 2)] for taps in self.filters]

    def respond(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each window, and where."""
        pairs = windows[:, :-1].astype(np.int32) << 8 | windows[:, 1:]
        strongest, where = [], []
        for width, tables in zip(WIDTHS, self.tables):
            n = windows.shape[1] - width + 1
            total = None
            for k, table in enumerate(tables):
                found = table.take((pairs if len(table) > 256 else windows)[:, 2 * k:2 * k + n], axis=0)
                total = found if total is None else np.add(total, found, out=total)
            strongest.append(total.max(axis=1))
            where.append(total.argmax(axis=1) if places else np.empty((len(windows), 0), int))
        return np.concatenate(strongest, axis=1), np.concatenate(where, axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self._softmax(np.maximum(self.respond(windows)[0] + self.bias, 0))

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.dense + self.offset
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, rate: float = 0.004) -> None:
        """Adam on the cross entropy; a filter learns where it responded most."""
        weights = [*self.filters, self.bias, self.dense, self.offset]
        means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(epochs):
            for rows in np.array_split(self.draw.permutation(len(windows)), max(1, len(windows) // 128)):
                self.prepare()
                strongest, where = self.respond(windows[rows], places=True)
                pooled = np.maximum(strongest + self.bias, 0)
                error = self._softmax(pooled)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = error @ self.dense.T * (pooled > 0)
                slopes = []
                for i, taps in enumerate(self.filters):
                    slope, own = np.zeros_like(taps), slice(i * FILTERS, (i + 1) * FILTERS)
                    for k in range(len(taps)):
                        seen = np.take_along_axis(windows[rows], where[:, own] + k, axis=1)
                        np.add.at(slope[k], (seen, np.arange(FILTERS)), back[:, own])
                    slopes.append(slope)
                step += 1
                for w, slope, mean, square in zip(weights, [*slopes, back.sum(0), pooled.T @ error, error.sum(0)], means, squares):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        self.prepare()

    def judge(self, texts: list[bytes]) -> np.ndarray:
        """The mean probabilities over all windows of each text."""
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        waiting: list[np.ndarray] = []
        owners: list[int] = []

        def flush() -> None:
            np.add.at(sums, owners, self.probabilities(np.stack(waiting)))
            waiting.clear()
            owners.clear()

        for i, text in enumerate(texts):
            for window in windows_of(text):
                waiting.append(window)
                owners.append(i)
                counts[i] += 1
                if len(waiting) == GROUP:
                    flush()
        if waiting:
            flush()
        return sums / np.maximum(counts, 1)[:, None]


def windows_of(text: bytes) -> Iterator[np.ndarray]:
    """Windows that cover ``text``; the last is filled up with zeros."""
    data = np.frombuffer(text, np.uint8)
    for start in range(0, max(1, len(data) - max(WIDTHS) + 1), WINDOW - max(WIDTHS) + 1):
        window = data[start:start + WINDOW]
        yield window if len(window) == WINDOW else np.pad(window, (0, WINDOW - len(window)))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_network(docs: DataFrame, sample: int = 3000, crops: int = 4) -> ByteNetwork | None:
    """A network for the languages in ``docs``, null if none is labelled.

    It learns from ``crops`` places in each of ``sample`` documents that are
    not held out, drawn so that rare languages get as many as common ones.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    counts = known.groupBy(F.col("lang").alias("language")).agg(F.count(F.lit(1)).alias("n"))
    drawn = lambda *salt: F.shiftrightunsigned(F.xxhash64("doc_id", *map(F.lit, salt)), 11) / F.lit(float(1 << 53))
    places = F.array(*(F.substring("text", (F.floor(drawn("crop", k) * F.greatest(F.length("text") - WINDOW // 2, F.lit(1))) + 1).cast("int"), F.lit(WINDOW)) for k in range(crops)))
    # The documents are drawn by their ids, so only their texts are fetched.
    chosen = (known.select("doc_id", "lang").join(counts, F.col("lang") == F.col("language"))
                   .select(F.col("doc_id").alias("chosen"), (-F.log(drawn("race") + 1e-18) * F.col("n")).alias("race"))
                   .orderBy("race", "chosen").limit(sample).distinct())
    rows = (known.select("doc_id", "lang", places.alias("crops")).join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen"))
                 .orderBy("race", "doc_id", "lang", "crops").limit(sample).select("lang", "crops").collect())
    if not rows:
        return None
    network, draw = ByteNetwork(sorted({row["lang"] for row in rows})), np.random.default_rng(1)
    windows, labels = [], []
    for row in rows:
        for crop in row["crops"]:
            # Short windows too, as many texts are short.
            n = int(math.exp(draw.uniform(math.log(12), math.log(4 * WINDOW))))
            windows.append(next(windows_of(crop.encode()[:min(n, WINDOW)])))
            labels.append(network.languages.index(row["lang"]))
    network.train(np.stack(windows), np.array(labels))
    network.tables = []  # made again by each worker, as they are large
    return network


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """(doc_id, lang_pred, score) of every row, judged by the text alone.

    A null text and one without a letter have ``und`` and score 0; so have all
    texts if there is no network. The score is the mean probability of the
    language over the text's windows.
    """
    letter = regex.compile(r"\p{L}")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if network:
            network.prepare()
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [text.as_py() or "" for text in part.column(1)]
                able = [i for i, text in enumerate(texts) if network and letter.search(text)]
                languages, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if able:
                    found = network.judge([texts[i].encode() for i in able])
                    for i, row, best in zip(able, found, found.argmax(axis=1)):
                        languages[i], scores[i] = network.languages[best], min(1.0, float(row[best]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                                 ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, "doc_id long, lang_pred string, score double")


def predict_languages(docs: DataFrame) -> DataFrame:
    """Train on the documents not held out, then judge all.

    Columns: doc_id, held_out, lang_pred and score.
    """
    return identify(docs, train_network(docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
