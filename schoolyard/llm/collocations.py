"""Collocations: phrases whose words stand together more often than apart.

Each task builds an index of the word ids of its texts in two directions, sorted
only as deep as phrases are long. For a word, the index gives the interval of all
its places; the words before them split it into the intervals of all pairs, and the
words behind those into that of all triples, with their counts. Most phrases are
rare, so counts travel in packs, one for each task that adds them up, and only
frequent phrases become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window, functions as F

from ..operators.lineage import materialise
from .repeats import mixed

#: Words in the longest phrases.
LONGEST = 3
#: Words indexed at once.
INDEXED = 2_000_000
#: Counts added up at once.
ADDED = 1_000_000
#: Bytes of text, at most and on average, for each task that adds up counts.
PACKED = 8_000_000
#: A byte that UTF-8 never has stands for the end of a piece.
_END = b"\xff"
_PIECES = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t" + bytes(range(65, 91)), _END * 10 + b" " + bytes(range(97, 123)))


def tokens(text: bytes) -> list[bytes]:
    """The words of ``text``, A-Z in lower case, with ``_END`` behind each piece."""
    text = text.translate(_PIECES).replace(_END, b" \xff ") + b" \xff"
    return [token for token in text.split(b" ") if token]


def _order(symbols: np.ndarray) -> np.ndarray:
    """Places in the order of the ``LONGEST`` symbols that start there."""
    bits = int(symbols.max()).bit_length()
    if bits * LONGEST > 63:
        return np.lexsort([np.append(symbols[k:], np.zeros(k, symbols.dtype)) for k in range(LONGEST)][::-1])
    key = symbols.astype(np.int64)
    for k in range(1, LONGEST):
        key <<= bits
        key[:-k] |= symbols[k:]
    return np.argsort(key)


def _extend(starts: np.ndarray, ends: np.ndarray, beside: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split intervals by the symbol beside each place.

    Returns for each new interval the old one it lies in, the symbol, how far in
    the index of the other direction it starts behind the old one, and its length.
    """
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    places = np.repeat(starts - before, sizes)
    places += np.arange(len(places))
    keys = np.repeat(np.arange(len(starts)) << 32, sizes)
    keys |= beside[places]
    del places
    keys.sort()
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(heads, append=len(keys))
    keys = keys[heads]
    inside = np.flatnonzero(keys & 0xFFFFFFFF)  # 0 is the end of a piece, which no phrase crosses
    keys = keys[inside]
    old = keys >> 32
    return old, (keys & 0xFFFFFFFF).astype(np.int32), heads[inside] - before[old], counts[inside]


def phrase_counts(symbols: np.ndarray) -> list[tuple[tuple[np.ndarray, ...], np.ndarray]]:
    """All words, pairs and triples in ``symbols``, each with its counts.

    ``symbols`` are word ids from 1 on, with 0 behind each piece.
    """
    before = np.roll(symbols, 1)[_order(symbols)]
    turned = symbols[::-1]
    behind = np.roll(turned, 1)[_order(turned)]
    sizes = np.bincount(symbols)
    ends = np.cumsum(sizes)
    words = np.arange(1, len(sizes), dtype=np.int32)
    # Both directions have all places of one word in the same interval.
    word, left, start, pairs = _extend(ends[1:] - sizes[1:], ends[1:], before)
    del before
    start += (ends - sizes)[1:][word]
    word = words[word]
    pair, right, _, triples = _extend(start, start + pairs, behind)
    return [((words,), sizes[1:]), ((left, word), pairs), ((left[pair], word[pair], right), triples)]


class _Shard:
    """Texts that wait to be indexed. A word has an id of its own in each language."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.ids: dict[str, dict[bytes, int]] = {}
        #: By id, the word and the number of its language. Id 0 stands for no word.
        self.names: list[bytes | None] = [None]
        self.langs = [0]
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, lang: str, text: bytes) -> None:
        words = tokens(text)
        ids = self.ids.setdefault(lang, {_END: 0})
        for word in words:
            if word not in ids:
                ids[word] = len(self.names)
                self.names.append(word)
        self.langs += [list(self.ids).index(lang)] * (len(self.names) - len(self.langs))
        self.parts.append(np.fromiter(map(ids.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def packs(self, n_packs: int) -> Iterator[pa.RecordBatch]:
        """The counts of all phrases, each phrase in the pack that its hash names.
        The empty phrase has the number of words. Nothing waits afterwards."""
        langs, n_ids, symbols = list(self.ids), len(self.names), np.concatenate(self.parts)
        hashes = np.fromiter((xxhash.xxh3_64_intdigest(name or b"") for name in self.names), np.uint64, n_ids)
        # Behind the words, an empty one for each language.
        names = pa.array(self.names + [b""] * len(langs), pa.binary())
        lang_of = np.array([*self.langs, *range(len(langs))], np.int32)
        self.clear()
        phrases = [np.pad(np.arange(n_ids, len(names), dtype=np.int32)[None], ((0, LONGEST - 1), (0, 0)))]
        packs, counts = [np.zeros(len(langs), np.int32)], [np.bincount(lang_of[symbols[symbols > 0]], minlength=len(langs)).astype(np.int32)]
        for words, n in phrase_counts(symbols):
            drawn = np.zeros(len(n), np.uint64)
            for ids in words:
                drawn += hashes[ids]
                drawn = mixed(drawn)
            packs.append(((drawn >> np.uint64(32)) % np.uint64(n_packs)).astype(np.int32))
            phrases.append(np.pad(np.stack(words), ((0, LONGEST - len(words)), (0, 0))))
            counts.append(n.astype(np.int32))
        del symbols, words, n, ids, drawn
        phrases, packs, counts = np.concatenate(phrases, axis=1), np.concatenate(packs), np.concatenate(counts)
        order = np.argsort(packs, kind="stable")
        ends = np.cumsum(np.bincount(packs))
        for pack, (start, end) in enumerate(zip([0, *ends.tolist()], ends.tolist())):
            # Phrases become text one pack at a time, as text takes the most memory.
            places = order[start:end]
            if len(places):
                words = phrases[:, places]
                phrase = pc.binary_join_element_wise(*(names.take(pa.array(ids)) for ids in words), b" ", null_handling="skip")
                found = pa.RecordBatch.from_arrays([pa.array(lang_of[words[0]]), phrase, pa.array(counts[places], pa.int64())], _COUNTS)
                yield pa.RecordBatch.from_arrays([pa.array([pack], pa.int32()), pa.array([langs], pa.list_(pa.string())),
                                                  pa.array([_write(found)], pa.binary())], ["pack", "langs", "counts"])


_COUNTS = ["lang", "phrase", "n"]


def _write(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=1))) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _added(tables: list[pa.Table]) -> pa.Table:
    # Each thread would keep phrases of its own.
    return pa.concat_tables(tables).group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")]).rename_columns(_COUNTS)


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, n): all phrases of up to three words that occur at least
    ``least`` times in a language. The empty phrase has the number of words."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_packs = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n_bytes // PACKED))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shard.add(lang, text.as_py())
                if shard.size >= INDEXED:
                    yield from shard.packs(n_packs)
        if shard.parts:
            yield from shard.packs(n_packs)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[str, int] = {}
        waiting: list[pa.Table] = []
        size = 0
        for batch in batches:
            for langs, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = pa.ipc.open_stream(counts.as_buffer()).read_all()
                own = np.array([numbers.setdefault(lang, len(numbers)) for lang in langs], np.int32)
                waiting.append(found.set_column(0, "lang", pa.array(own[found["lang"].to_numpy()])))
                size += len(found)
                if size >= ADDED:
                    waiting, size = [_added(waiting)], 0
        if waiting:
            total, names = _added(waiting), pa.array(list(numbers), pa.string())
            for part in total.filter(pc.greater_equal(total["n"], least)).to_batches(max_chunksize=10_000):
                yield pa.RecordBatch.from_arrays([names.take(part["lang"]), part["phrase"].cast(pa.string()), part["n"]], _COUNTS)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return (texts.mapInArrow(count, "pack int, langs array<string>, counts binary").repartitionById(n_packs, F.col("pack"))
                 .select("langs", "counts").mapInArrow(add, "lang string, phrase string, n long"))


def collocations(docs: DataFrame, least: int = 10, most_inside: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two and three words of each language, by how often
    their words stand together.

    Columns: lang, rank, phrase, a (how often it occurs), l and r (how often its two
    parts do), n (words of the language) and score, a * a / (l * r) in millionths.
    A triple is cut where its score is lowest, the earlier cut on a tie. Phrases
    end at punctuation and line ends. Those that occur fewer than ``least`` times
    are left out, and pairs of which ``most_inside`` per cent or more lie in one
    longer phrase. Null texts are empty, null languages ``und``; repeated rows
    count each time. Equal scores are ordered by ``a``, then by the phrase's bytes.
    """
    counts = materialise(count_phrases(docs, least))
    part = lambda name: counts.select(F.col("lang"), F.col("phrase").alias(f"{name} part"), F.col("n").alias(name))
    words = F.split("phrase", " ")
    phrases = counts.where(F.contains("phrase", F.lit(" "))).withColumnRenamed("n", "a")
    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    scored = (cuts.withColumn("l part", F.expr("substring_index(phrase, ' ', k)"))
                  .withColumn("r part", F.expr("substring(phrase, length(`l part`) + 2)"))
                  .join(part("l"), ["lang", "l part"]).join(part("r"), ["lang", "r part"])
                  .withColumn("score", F.expr("cast(cast(a as decimal(16)) * cast(a as decimal(16)) * 1000000BD"
                                              " div (cast(l as decimal(18)) * cast(r as decimal(18))) as long)"))
                  .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # How often the most frequent longer phrase around each pair occurs.
    around = (phrases.where(F.size(words) == LONGEST)
                     .select("lang", F.col("a").alias("longer"), F.explode(F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
                     .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    left = (scored.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < most_inside * F.col("a")))
                  .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # The best of each part of a language first, so that no task ranks all its phrases.
    order = F.desc("score"), F.desc("a"), F.asc("phrase")
    best = left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    totals = counts.where(F.col("phrase") == "").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
