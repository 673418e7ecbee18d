"""Byte-level BPE encoding and decoding by a table of merge ranks.

A text is split by a pattern; within each match the adjacent pair of byte
strings with the lowest rank is joined until no pair has a rank. Decoding
concatenates the byte strings of the ids. Documents are encoded where they are
read: no row moves between tasks, and each distinct word is merged once per
worker.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from .pieces import SPLIT_PATTERN, StepwiseMemory, groups

#: Stands for the rank of a pair that is never joined; above all ranks.
NO_RANK = 1 << 40
#: From this length on, words are merged with a heap, which is slower for short ones.
LONG = 200
#: Matches of the split pattern whose ids are remembered.
MATCHES = 200_000


class BytePairCodec:
    """Encodes and decodes with the ranks of one vocabulary file: lines of a
    base64 byte string and its rank, which is also its id."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.pieces = {rank: piece for piece, rank in self.ranks.items()}
        self.memory = StepwiseMemory(self._encode_piece)
        # Words come with several signs behind them, so in several pieces.
        self.encode_match = lru_cache(MATCHES)(self._encode_match)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def merge(self, word: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        ranks = self.ranks
        if word in ranks:
            return [ranks[word]]
        if len(word) > LONG:
            return self._merge_long(word)
        parts = [word[i:i + 1] for i in range(len(word))]
        pairs = [ranks.get(a + b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while pairs and (least := min(pairs)) != NO_RANK:
            at = pairs.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = ranks.get(parts[at - 1] + parts[at], NO_RANK)
            if at < len(pairs):
                pairs[at] = ranks.get(parts[at] + parts[at + 1], NO_RANK)
        return [ranks[part] for part in parts]

    def _merge_long(self, word: bytes) -> list[int]:
        """As ``merge``, in time that hardly grows faster than the word: a heap gives
        the next pair, leftmost first, and parts link to their neighbours."""
        ranks, n = self.ranks, len(word)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))  # by the place where a part starts
        waiting = [(rank, at, at + 2) for at in range(n - 1) if (rank := ranks.get(word[at:at + 2])) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, at, end = heapq.heappop(waiting)
            middle = ends[at]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of the two parts has been joined to another
            ends[at], ends[middle] = end, 0
            if end < n:
                before[end] = at
            for start, stop in ((before[at], end), (at, ends[end] if end < n else 0)):
                if start >= 0 and stop and (rank := ranks.get(word[start:stop])) is not None:
                    heapq.heappush(waiting, (rank, start, stop))
        return [ranks[word[at:end]] for at, end in enumerate(ends) if end]

    def _encode_match(self, word: str) -> bytes:
        return b"".join([b"%d " % rank for rank in self.merge(word.encode())])

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self.encode_match, self.split(piece)))

    def encode_decimal(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as decimal numbers, joined by one blank."""
        return [self.memory.encode(text)[:-1] for text in texts]

    def encode(self, text: str) -> list[int]:
        return list(map(int, self.encode_decimal([text])[0].split()))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a rank file, loaded once per worker."""
    return BytePairCodec(path)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, ids): the token ids of every text.

    A null or empty text has no ids. Every row of ``docs`` gives one row, also
    when ids repeat or are null. ``ranks_path`` must be readable by each worker.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks_path)
        for batch in batches:
            done = 0
            for texts in groups(batch.column(1)):
                ids = [list(map(int, decimal.split())) for decimal in own.encode_decimal(texts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(done, len(ids)), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])
                done += len(ids)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, text): the texts of what ``encode_documents`` returned."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks_path)
        for batch in batches:
            texts = [own.decode(ids.as_py() or []).decode(errors="replace") for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode the ids again and return digests of both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    blank) and decoded_sha256 (of the decoded bytes), which equals the digest
    of the text's UTF-8 bytes. A null or empty text has no tokens and both
    digests of the empty string. One row per row of ``docs``.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(ranks_path)
        for batch in batches:
            rows: list[tuple[int, str, str]] = []
            for texts in groups(batch.column(1)):
                for decimal in own.encode_decimal(texts):
                    ids = list(map(int, decimal.split()))
                    rows.append((len(ids), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(own.decode(ids)).hexdigest()))
            counts, of_ids, of_bytes = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
