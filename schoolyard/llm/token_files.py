"""Token ids in Arrow files of equal-length sequences.

Documents are put in ascending order of ``doc_id`` by a range shuffle. Each
task joins the ids of its documents, an end id after each, cuts them into
sequences of equal length and writes one Arrow file: record batches of
fixed-size lists, ``ids`` and ``mask`` (false for the filling of the last
sequence). Sequence k lies in batch ``k // BATCH`` at row ``k % BATCH``, so a
reader maps the file and takes any sequence without copying. A second small
Arrow file lists the part's documents with their places.

A task that runs again writes files of new names; only those listed in the
returned parts count.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from ..operators.lineage import materialise
from .pieces import PieceMemory, groups

#: Sequences in each record batch.
BATCH = 128
#: New words to encode as one text.
LINES = 100


class _Encoder:
    """A tokenizer file's ids as packed numbers of the least sufficient width."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        # Only a byte-level tokenizer allows for encoding word by word.
        whole_words = '"type":"ByteLevel"' in self.tokenizer.pre_tokenizer.__getstate__().decode()
        self.encode_all = PieceMemory(self._packed, self._packed_words).encode if whole_words else self._packed
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids

    def _packed(self, texts: list[str]) -> list[bytes]:
        return [np.array(found.ids, self.dtype).tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _packed_words(self, words: list[str]) -> list[bytes]:
        """As ``_packed``, for words without inner white space that begin with a
        blank: as lines of one text, as each text costs the library more than a
        word. The ids of the line ends part them again."""
        packed: list[bytes] = []
        for start in range(0, len(words), LINES):
            lines = words[start:start + LINES]
            ids = np.array(self.tokenizer.encode_batch_fast(["\n".join(lines)], add_special_tokens=False)[0].ids, self.dtype)
            ends = np.flatnonzero(ids == self.line_end[0])
            if len(self.line_end) != 1 or len(ends) != len(lines) - 1:  # line ends are joined to other signs
                packed += self._packed(lines)
                continue
            data, places = ids.tobytes(), (np.append(ends, len(ids)) * ids.itemsize).tolist()
            packed += [data[begin:end] for begin, end in zip([0, *(place + ids.itemsize for place in places)], places)]
        return packed

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.frombuffer(ids, self.dtype) for ids in self.encode_all(texts)]


@lru_cache(maxsize=2)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


class SequenceWriter:
    """Writes ids one after the other into sequences of ``length``."""

    def __init__(self, path: str, length: int, dtype: np.dtype):
        filesystem, name = fs.FileSystem.from_uri(path)
        self.length, self.dtype = length, dtype
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = filesystem.open_output_stream(name)
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= (full := self.length * BATCH):
            joined = np.concatenate(self.waiting)
            cut = len(joined) // full * full
            for start in range(0, cut, full):
                self._write(joined[start:start + full], full)
            self.waiting, self.n_waiting = [joined[cut:]], len(joined) - cut

    def _write(self, ids: np.ndarray, n: int) -> None:
        mask = np.arange(len(ids)) < n
        self.writer.write(pa.record_batch([pa.FixedSizeListArray.from_arrays(pa.array(a), self.length) for a in (ids, mask)], schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            filled = np.zeros(-(-self.n_waiting // self.length) * self.length, self.dtype)
            filled[:self.n_waiting] = np.concatenate(self.waiting)
            self._write(filled, self.n_waiting)
        self.writer.close()
        self.sink.close()


def open_sequences(path: str) -> pa.ipc.RecordBatchFileReader:
    """A reader with random access to a part's sequences; a local file is
    mapped, not read."""
    filesystem, name = fs.FileSystem.from_uri(path)
    return pa.ipc.open_file(pa.memory_map(name) if isinstance(filesystem, fs.LocalFileSystem) else filesystem.open_input_file(name))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, length: int = 1024) -> DataFrame:
    """Encode every text, put ``end_id`` after it and write the files.

    Returns one row per part, kept in the session's checkpoint folder: part
    (its place in the order), path (without ending), n_docs and n_ids. A null
    text counts as empty and has the end id alone; documents without a doc_id
    come first; equal doc_ids stay together in no fixed order. No documents
    give no parts. ``folder`` must be shared by all workers.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, writer = _encoder(tokenizer_path), TaskContext.get().partitionId(), None
        path = f"{folder.rstrip('/')}/part-{part:06d}-{uuid.uuid4().hex}"
        end = np.array([end_id], encoder.dtype)
        places: list[tuple[int | None, int, int]] = []
        for batch in batches:
            encoded = (ids for texts in groups(batch.column(1)) for ids in encoder.encode(texts))
            for doc_id, ids in zip(batch.column(0), encoded):
                if writer is None:
                    filesystem, name = fs.FileSystem.from_uri(folder)
                    filesystem.create_dir(name, recursive=True)
                    writer = SequenceWriter(f"{path}.ids.arrow", length, encoder.dtype)
                start = writer.n_ids
                writer.add(ids)
                writer.add(end)
                places.append((doc_id.as_py(), start, writer.n_ids - start))
        if writer is None:
            return
        writer.close()
        columns = [pa.array(values, pa.int64()) for values in zip(*places)]
        filesystem, name = fs.FileSystem.from_uri(f"{path}.docs.arrow")
        with filesystem.open_output_stream(name) as sink:
            table = pa.table(columns, ["doc_id", "start", "n_ids"])
            with pa.ipc.new_file(sink, table.schema) as index:
                index.write_table(table, max_chunksize=10_000)
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": len(places), "n_ids": writer.n_ids}])

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                   .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return materialise(ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long"))


def read_token_files(parts: DataFrame) -> DataFrame:
    """The documents found in the files of ``write_token_files``.

    Columns: doc_id, start (ids of all documents before it), n_tokens (with
    the end id) and ids_crc32, the checksum of the ids as little-endian
    unsigned 32-bit numbers. One task reads one part.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                sequences, index = open_sequences(f"{part['path']}.ids.arrow"), open_sequences(f"{part['path']}.docs.arrow")
                at, ids, first = -1, np.array([], "<u4"), 0
                for k in range(index.num_record_batches):
                    places = index.get_batch(k)
                    sums = []
                    for start, n in zip(places.column(1).to_pylist(), places.column(2).to_pylist()):
                        done = checksum = 0
                        while done < n:
                            if start + done >= first + len(ids):
                                first, at = first + len(ids), at + 1
                                ids = sequences.get_batch(at).column(0).values.to_numpy().astype("<u4")
                            piece = ids[start + done - first:start + n - first]
                            checksum, done = zlib.crc32(piece, checksum), done + len(piece)
                        sums.append(checksum)
                    starts = pa.array(places.column(1).to_numpy() + part["before"])
                    yield pa.RecordBatch.from_arrays([places.column(0), starts, places.column(2), pa.array(sums, pa.int64())],
                                                     ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file: a running total over them is small at any size.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.select("path", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    return placed.repartition(max(1, parts.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
