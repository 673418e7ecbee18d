"""Removing byte strings that occur earlier in the corpus.

Every string of 100 bytes that also starts at an earlier place, in an earlier
document or in the same one, is taken out. Texts are treated as UTF-8 bytes, so
repeats are found in any script and across word borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from .repeats import covered, mixed, with_repeats

#: Bytes in a window.
WINDOW = 100
_HASHES = mixed(np.arange(1, 257, dtype=np.uint64))


def byte_hashes(text: bytes) -> np.ndarray:
    return _HASHES[np.frombuffer(text, np.uint8)]


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): ``kept`` are the bytes left.

    ``n_spans`` counts the stretches taken out. Strings are judged on the texts
    as they came, may overlap, and never go on into the next document. A null text
    counts as empty. Rows without a doc_id keep all bytes and count against
    none; repeated rows are judged alike, and of different texts with one doc_id
    only one is judged. Cuts may part the bytes of a character.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, kept = [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_py(), np.uint8)
                gone = covered(len(data), found, window)
                counts.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))))
                kept.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(n, pa.int64()) for n in zip(*counts)), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_repeats(texts, byte_hashes, window, within=True).mapInArrow(
        keep, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def removal_report(docs: DataFrame) -> DataFrame:
    """What is removed from each document, with a digest of what is kept."""
    return remove_repeated_strings(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
