"""Removing word passages that an earlier document has already.

Every run of 50 words that also occurs in a document with a smaller doc_id is
taken out, found by recompression of the word sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from .repeats import covered, with_repeats

#: Words in a window.
WINDOW = 50


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word; words end at ASCII white space."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): ``kept`` are the words left, joined by
    one blank, as bytes.

    Windows are judged on the texts as they came, so what is removed from one
    document still counts against later ones. A null text has no words. Rows
    without a doc_id keep all words and count against none; repeated rows are
    judged alike, and of different texts with one doc_id only one is judged.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                words = text.as_py().split()
                gone = covered(len(words), found, window)
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
                kept.append(b" ".join(word for word, out in zip(words, gone.tolist()) if not out) if n_removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    return with_repeats(texts, word_hashes, window, within=False).mapInArrow(
        keep, "doc_id long, n_words long, n_removed long, kept binary")


def removal_report(docs: DataFrame) -> DataFrame:
    """What is removed from each document, with a digest of what is kept."""
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
