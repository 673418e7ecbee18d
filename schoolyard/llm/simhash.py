"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits; two documents are linked if theirs differ in at most
two. Fingerprints are cut into three segments. Two wrong bits leave one segment
intact, and the segment after it differs in at most two bits. The perfect
Golay code has exactly one codeword within three bits of every 23-bit word;
decoding a segment and its one-bit neighbours gives one to six codewords, and
two segments that differ in up to two bits share one of them, that of the word
between them. An intact segment with such a codeword is a key.

Fingerprints that share no key with another have no link. Those that do are
verified without comparing pairs: two fingerprints differ in at most two bits
exactly if they have a common word at one bit or less from both, and such a word
has no more than 65 fingerprints around it, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from ..operators.graph import connected_components
from ..operators.lineage import materialise

#: Seed of the shingle hashes.
SEED = 42
#: First bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: The generator polynomial of the binary Golay code of 23 bits, 12 of them free.
GENERATOR = 0b110001110101


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text's word shingles, repeats included.

    A-Z count as lower case and words end at ASCII white space. A bit is 1 if
    it is set in over half the shingle hashes. A text with fewer words than a
    shingle has one shingle of all of them; one without words has 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    counts, n = np.zeros(64, np.int64), len(words) - width + 1
    for start in range(0, n, 1 << 15):
        part = words[start:start + (1 << 15) + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.array([xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits): the fingerprint of each text as a signed 64-bit number."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(sketch, "doc_id long, bits long")


def _syndrome(words: np.ndarray) -> np.ndarray:
    """What remains of 23-bit words when divided by the generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (GENERATOR << bit - 11)
    return rest


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """The error of at most three bits that belongs to each syndrome."""
    single = [0, *(1 << i for i in range(23))]
    errors = np.unique([a | b | c for a in single for b in single for c in single])
    table = np.zeros(1 << 11, np.int64)
    table[_syndrome(errors)] = errors
    return table


def codewords(segments: np.ndarray, width: int) -> np.ndarray:
    """The indices of the codewords nearest to each segment and to its one-bit
    neighbours: a row for each segment, -1 where an index repeats."""
    near = segments[:, None] ^ np.array([0, *(1 << i for i in range(width))])
    found = np.sort((near ^ _errors()[_syndrome(near)]) >> 11, axis=1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return found


def golay_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys of fingerprints, and for each key the row it belongs to."""
    parts = [(bits.view(np.uint64) >> np.uint64(start)).view(np.int64) & (1 << width) - 1 for start, width in SEGMENTS]
    keys, rows = [], []
    for i, intact in enumerate(parts):
        after = (i + 1) % len(SEGMENTS)
        found = codewords(parts[after], SEGMENTS[after][1])
        row, column = np.nonzero(found >= 0)
        keys.append((i << 22 | intact[row]) << 12 | found[row, column])
        rows.append(row)
    return np.concatenate(keys), np.concatenate(rows)


def _with_keys(prints: DataFrame) -> DataFrame:
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = golay_keys(batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(keys), *(batch.take(pa.array(rows)).columns)], ["key", "node", "bits"])

    return prints.select("node", "bits").mapInArrow(keyed, "key long, node long, bits long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest doc_id
    that links of at most ``max_bits`` differing bits lead to, itself included.
    The keys are made for two bits, so ``max_bits`` must be 2. Null texts count
    as empty; empty texts have fingerprint zero and are linked like any other.
    Rows without a doc_id get the component of their fingerprint, null if no
    other row has it.
    """
    if max_bits != 2:
        raise ValueError("the keys find fingerprints that differ in at most two bits")
    prints = materialise(fingerprints(docs, shingle_words))
    # Equal fingerprints are one node, named by the smallest doc_id.
    nodes = materialise(prints.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"))
    keys = _with_keys(nodes)
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = keys.join(shared, "key", "left_semi").select("node", "bits").distinct()
    masks = F.array(F.lit(0).cast("long"), *(F.lit((1 << i) - (1 << 64 if i == 63 else 0)).cast("long") for i in range(64)))
    around = candidates.select("node", F.explode(masks).alias("mask"), "bits").select("node", F.col("bits").bitwiseXOR(F.col("mask")).alias("word"))
    groups = around.groupBy("word").agg(F.collect_set("node").alias("nodes")).where(F.size("nodes") > 1)
    links = groups.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).where("a < b").distinct()
    components = connected_components(materialise(links))
    named = (nodes.join(components, "node", "left")
                  .select(F.col("bits").alias("same"), F.coalesce("component", "node").alias("component_id")))
    return (prints.join(named, F.col("bits") == F.col("same"), "left")
                  .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))
