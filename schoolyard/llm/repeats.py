"""Long repeats between token sequences, found by recompression.

Recompression names runs of equal symbols and pairs of neighbours, round after
round. A name is a hash of what it stands for, so all tasks give equal substrings
equal names without asking each other. Whether two symbols are joined depends on
them and their close surroundings alone, because symbols stop growing at a
fixed length. Equal windows therefore have the same symbol boundaries inside,
apart from ``CONTEXT`` tokens at either end, and at least one of them.

Each window is anchored at the inner boundary whose surroundings hash lowest.
Consecutive windows with one anchor form a block. Spark then groups by hash:

1. Anchors whose surroundings occur once have no repeat; most rows end here.
2. Blocks equal to an earlier block repeat as a whole.
3. The others, at the ends of repeats, are cut into parts and those compared in the
   same way, by the tokens that all windows of a part share. The last parts are
   single windows.

Nothing compares pairs, and sequences of any length give rows in proportion.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..operators.lineage import materialise

#: The longest symbols that each round joins.
ROUNDS = (2, 4)
#: Tokens on each side of a boundary that decide whether it is one.
CONTEXT = 14
#: Tokens handled at once: short sequences together, long ones in overlapping parts.
STRETCH = 60_000
#: Windows compared together at the ends of repeats, from step to step.
PARTS = (12, 1)
#: An odd number whose powers weigh the tokens of a substring.
_BASE = 0x5851F42D4C957F2D
_MANY = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit numbers scattered over the whole range, one to one."""
    values = values * _MANY
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    return values


def _without(places: np.ndarray, n: int) -> np.ndarray:
    keep = np.ones(n, bool)
    keep[places] = False
    return keep


def boundaries(tokens: np.ndarray) -> np.ndarray:
    """Where the symbols start after all rounds. ``tokens`` are hashes."""
    starts, names = np.arange(len(tokens)), tokens.copy()
    for number, most in enumerate(ROUNDS, 1):
        # Runs: all of one symbol, if the whole run is short enough.
        again = np.flatnonzero(names[1:] == names[:-1]) + 1
        heads = np.flatnonzero(np.diff(again, prepend=-1) != 1)
        counts = np.diff(np.append(heads, len(again))) + 1
        first = again[heads] - 1
        lengths = np.append(starts, len(tokens))[first + counts] - starts[first]
        short = lengths <= most
        names[first[short]] = mixed(names[first[short]] + counts[short].astype(np.uint64))
        keep = _without(again[np.repeat(short, counts - 1)], len(names))
        names, starts = names[keep], starts[keep]
        # Pairs: a left-hand symbol and a right-hand one, sides drawn by name.
        small = np.diff(starts, append=len(tokens)) <= most
        left = (names * (_MANY + np.uint64(2 * number))) >> np.uint64(63) == 0
        joined = np.flatnonzero((left & small)[:-1] & (~left & small)[1:])
        names[joined] = mixed(names[joined] * np.uint64(3) + mixed(names[joined + 1]))
        keep = _without(joined + 1, len(names))
        names, starts = names[keep], starts[keep]
    return starts


@lru_cache(maxsize=2)
def _all_powers(base: int) -> np.ndarray:
    powers = np.full(STRETCH + (1 << 16), base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number, modulo 2 to the 64th."""
    if n <= len(_all_powers(base)):
        return _all_powers(base)[:n]
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class SubstringHashes:
    """Hashes of any substrings of a token sequence."""

    def __init__(self, tokens: np.ndarray):
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(tokens * _powers(_BASE, len(tokens)), dtype=np.uint64)))
        self.inverses = _powers(pow(_BASE, -1, 1 << 64), len(tokens))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverses[start])


def margin(window: int) -> int:
    """Tokens at either end of a window where it has no anchor. They are all
    part of the anchor's surroundings; the longer these are, the fewer agree by
    chance, but the more anchors there are."""
    return max(CONTEXT, 22 * window // 100)


def blocks(tokens: np.ndarray, window: int, lengths: list[int] | None = None) -> tuple[np.ndarray, ...]:
    """For each block of ``tokens``: its first and last window, the hash of its
    anchor's surroundings, that of all its tokens, and the anchor's place.

    ``lengths`` are those of the sequences that ``tokens`` joins, if there are
    several; no window goes on into the next sequence.
    """
    edge, places, hashes = margin(window), boundaries(tokens), SubstringHashes(tokens)
    places = places[(places >= edge) & (places <= len(tokens) - edge)]
    # The hash decides and the place breaks ties, leftmost first.
    order = np.full(len(tokens), np.iinfo(np.uint64).max, np.uint64)
    order[places] = hashes.of(places - edge, places + edge) >> np.uint64(20) << np.uint64(20) | places.astype(np.uint64)
    # The least over each window's inner places, by doubling.
    width, least, reach = window - 2 * edge + 1, order[edge:], 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    n = len(tokens) - window + 1
    least = np.minimum(least[:n], least[width - reach:width - reach + n])
    new = np.concatenate(([True], least[1:] != least[:-1]))
    ends = np.cumsum(lengths or [len(tokens)])
    new[ends[:-1]] = new[np.maximum(ends[:-1] - window + 1, 0)] = True
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1
    inside = first + window <= ends[np.searchsorted(ends, first, side="right")]
    first, last = first[inside], last[inside]
    anchor = (least[first] & np.uint64((1 << 20) - 1)).astype(np.int64)
    return (first, last, hashes.of(anchor - edge, anchor + edge),
            mixed(hashes.of(first, last + window) + (anchor - first).astype(np.uint64)), anchor)


Tokenise = Callable[[bytes], np.ndarray]
#: A block by its anchor's place and how far before it the first and last windows start;
#: small numbers take little room in a shuffle.
_COLUMNS = ["doc_id", "anchor", "farthest", "nearest", "near", "block"]
_BLOCKS = ", ".join(f"{name} long not null" for name in _COLUMNS)


def _stretches(tokens: np.ndarray, window: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of ``tokens`` that together hold each window once."""
    for start in range(0, max(0, len(tokens) - window + 1), STRETCH):
        yield start, tokens[start:start + STRETCH + window - 1]


def _find_blocks(docs: DataFrame, tokenise: Tokenise, window: int) -> DataFrame:
    """The blocks of every text, in the columns ``_COLUMNS``."""
    def judge(parts: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
        lengths = [len(tokens) for _, _, tokens in parts]
        first, last, near, block, anchor = blocks(np.concatenate([tokens for _, _, tokens in parts]), window, lengths)
        ends = np.cumsum(lengths)
        part = np.searchsorted(ends, first, side="right")
        place = anchor + (np.array([start for _, start, _ in parts]) - (ends - lengths))[part]
        doc_ids = np.array([doc_id for doc_id, _, _ in parts])[part]
        columns = doc_ids, place, anchor - first, anchor - last, near.view(np.int64), block.view(np.int64)
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), _COLUMNS)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[int, int, np.ndarray]] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for start, tokens in _stretches(tokenise(text.as_py()), window):
                    waiting.append((doc_id, start, tokens))
                    size += len(tokens)
                    if size >= STRETCH:
                        yield judge(waiting)
                        waiting, size = [], 0
        if waiting:
            yield judge(waiting)

    return docs.mapInArrow(find, _BLOCKS)


def _split(docs: DataFrame, found: DataFrame, tokenise: Tokenise, window: int, most: int) -> DataFrame:
    """The blocks ``found`` cut into parts of up to ``most`` windows, at fixed
    distances from the anchor. ``near`` becomes the hash of the tokens that all
    windows of a part share, and ``block`` that of all its tokens."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, own in zip(*(batch.column(i) for i in range(3))):
                if not own.is_valid:
                    continue
                tokens, rows = tokenise(text.as_py()), own.values
                columns = np.stack([rows.field(i).to_numpy() for i in range(4)])
                columns = columns[:, np.argsort(columns[0])]
                for start in range(0, columns.shape[1], 2000):
                    anchor, farthest, nearest, near = columns[:, start:start + 2000]
                    first, last = anchor - farthest, anchor - nearest
                    low = int(first.min())
                    hashes = SubstringHashes(tokens[low:int(last.max()) + window])
                    counts = farthest // most - nearest // most + 1
                    step = np.repeat(nearest // most - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                    first, last, near, anchor = (np.repeat(column, counts) for column in (first, last, near, anchor))
                    latest = anchor - step * most
                    earliest = latest - most + 1
                    first, last = np.maximum(first, earliest), np.minimum(last, latest)
                    # The old ``near`` has a say in ``block``, so that both together are longer than one hash.
                    block = mixed(hashes.of(first - low, last + window - low) + near.view(np.uint64))
                    near = hashes.of(latest - low, earliest + window - low)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(near), doc_id.as_py())),
                         *map(pa.array, (anchor, anchor - first, anchor - last, near.view(np.int64), block.view(np.int64)))], _COLUMNS)

    by_text = found.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "farthest", "nearest", "near")).alias("blocks"))
    # Joined from the left, as callers join the ranges: so texts move once.
    return docs.join(by_text, "doc_id", "left").select("doc_id", "text", "blocks").mapInArrow(split, _BLOCKS)


def repeated_windows(docs: DataFrame, tokenise: Tokenise, window: int, within: bool) -> DataFrame:
    """(doc_id, ranges): the windows of each text that occur earlier.

    ``docs`` has doc_id and text as bytes, and rows without a doc_id are left
    out; ``ranges`` holds two arrays, the first and the last of consecutive windows,
    by the place of their first token.
    Earlier means in a document with a smaller doc_id and, if ``within``, also
    at an earlier place of the same one. Texts without a repeat have no row.
    """
    if window < 2 * margin(window) + 2 * ROUNDS[-1]:
        raise ValueError("the window is too short to hold a symbol boundary for certain")

    first, last = (F.col("anchor") - F.col("farthest")).alias("first"), (F.col("anchor") - F.col("nearest")).alias("last")

    def after(place: Column) -> Column:
        return place > F.col("earliest") if within else F.col("doc_id") > F.col("earliest.doc_id")

    found = _find_blocks(docs.where(F.col("doc_id").isNotNull()), tokenise, window)
    # A window, not a join, so that texts are searched and blocks shuffled once.
    left = materialise(found.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("near"))).where("n > 1").drop("n"), free=True)
    ranges = []
    # All uses of ``left`` and ``earliest`` below read the same columns, and no semi-join
    # slips below another join, so Spark shuffles each once. Dealing out ``left`` before it
    # is grouped lets the grouping and the join share one shuffle, and texts are split once.
    for most in (*PARTS, None):
        left = left.repartition("near", "block")
        place = F.struct("doc_id", first, last if most else first.alias("last"))
        earliest = left.groupBy("near", "block").agg(F.min(place).alias("earliest"))
        judged = left.join(earliest, ["near", "block"])
        ranges.append(judged.where(after(place)).select("doc_id", first, last if most else first.alias("last")))
        if most:
            # The first of each kind of block stands for all later ones.
            several = earliest.groupBy("near").agg(F.count("earliest").alias("n")).where("n > 1").select("near")
            left = _split(docs, judged.where(~after(place)).join(several, "near"), tokenise, window, most)
    return reduce(DataFrame.unionByName, ranges).groupBy("doc_id").agg(
        F.struct(F.collect_list("first").alias("first"), F.collect_list("last").alias("last")).alias("ranges"))


def with_repeats(docs: DataFrame, tokenise: Tokenise, window: int, within: bool) -> DataFrame:
    """``docs`` (doc_id, text) with the ``ranges`` of ``repeated_windows``.

    Where different texts share a doc_id, the one with the smallest hash takes part;
    the others have no ranges and count against none.
    """
    named = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.xxhash64("text").alias("text_id"))
    first = named.groupBy("doc_id").agg(F.min("text_id").alias("first"), F.max("text_id").alias("last")).where("first != last").select("doc_id", "first")
    if first.isEmpty():
        return docs.join(repeated_windows(docs, tokenise, window, within), "doc_id", "left").select("doc_id", "text", "ranges")
    judged = docs.join(first, "doc_id", "left").withColumn("left out", F.coalesce(F.xxhash64("text") != F.col("first"), F.lit(False)))
    judged = materialise(judged.select("doc_id", "text", "left out"))
    part = judged.where(~F.col("left out")).select("doc_id", "text")
    found = part.join(repeated_windows(part, tokenise, window, within), "doc_id", "left").select("doc_id", "text", "ranges")
    return found.unionByName(judged.where("`left out`").select("doc_id", "text"), allowMissingColumns=True)


def covered(n_tokens: int, ranges: pa.Scalar, window: int) -> np.ndarray:
    """Which tokens lie in the windows of ``ranges``."""
    steps = np.zeros(n_tokens + 1, np.int64)
    if ranges.is_valid:
        first, last = (ranges[name].values.to_numpy() for name in ("first", "last"))
        np.add.at(steps, first, 1)
        np.add.at(steps, np.minimum(last + window, n_tokens), -1)
    return np.cumsum(steps[:-1]) > 0
