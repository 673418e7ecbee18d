"""The trie of conversations that begin alike.

Turns are numbered in a dictionary, so that a conversation is a sequence of
numbers. Spark sorts the sequences and gives each task a range of them, its shard.
There they go into a ternary search tree, median first, which keeps it balanced:
each node links to smaller and larger turns at its place, and to those that follow.

Only nodes on the first and the last path of a shard can go on in its neighbours.
How long a path two neighbours share is a number for each shard, so every task
knows which of its nodes are open and in which shard they begin. Their sums are
added up in the end; all other nodes are complete at once.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ..operators.ids import assign_dense_ids
from ..operators.lineage import materialise
from .text import word_count

#: Ids in one row, where a node's conversations lie in several shards.
CHUNK = 1000
_SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
#: An open node is named by the shard in which it begins and its depth.
_PARTIAL = ["begins", "depth", "shard", "chunk", "parent_begins", "parent_conv_id", "conv_id", *_SUMS]
_NODE = ["begins", "depth", "parent_begins", "parent_conv_id", "conv_id", *_SUMS]


class TurnTree:
    """A ternary search tree of turn sequences; node 0 is the textless root.

    All links are places in arrays, and 0 stands for none.
    """

    def __init__(self) -> None:
        self.turn, self.smaller, self.larger, self.next = (array("q", [0]) for _ in range(4))
        self.parent, self.depth, self.words = array("q", [-1]), array("q", [0]), array("q", [0])
        self.members, self.least = array("q", [0]), array("q", [(1 << 63) - 1])
        self.ends: dict[int, tuple[int, int]] = {}

    def _new(self, turn: int, words: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.smaller, 0), (self.larger, 0), (self.next, 0), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.words, words), (self.members, 0), (self.least, (1 << 63) - 1)):
            column.append(value)
        return len(self.turn) - 1

    def _child(self, parent: int, turn: int, words: int) -> int:
        links, at = self.next, parent
        while links[at]:
            at = links[at]
            if self.turn[at] == turn:
                return at
            links = self.smaller if turn < self.turn[at] else self.larger
        links[at] = self._new(turn, words, parent)
        return links[at]

    def add(self, turns: Iterable[int], words: Iterable[int], rows: tuple[int, int], least: int) -> list[int]:
        """Insert the sequence that ``rows`` share; returns its nodes from the root."""
        path = [0]
        for turn, n in zip(turns, words):
            path.append(self._child(path[-1], turn, n))
        for node in path:
            self.members[node] += rows[1] - rows[0]
            self.least[node] = min(self.least[node], least)
        self.ends[path[-1]] = rows
        return path


def _medians(n: int) -> Iterator[int]:
    """0 to n - 1, the middle first, then those of both halves, and so on."""
    waiting = [(0, n)]
    while waiting:
        low, high = waiting.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            waiting += (low, middle), (middle + 1, high)


def _shard_nodes(shard: int, shared: list[int], through: list[int], conv_ids: array, paths: list[tuple[int, array, array]]) -> Iterator[tuple]:
    """The nodes of one shard, in the columns ``_PARTIAL`` and ``ends``.

    ``shared[i]`` is the number of turns that the first sequence of shard i and the
    last one before it begin with, -1 if there is none before; ``through[i]`` is how
    many of them all of shard i begins with.
    """
    tree, trails = TurnTree(), {}
    for i in _medians(len(paths)):
        start, turns, words = paths[i]
        end = paths[i + 1][0] if i + 1 < len(paths) else len(conv_ids)
        path = tree.add(turns, words, (start, end), conv_ids[start])
        if i in (0, len(paths) - 1):
            trails[i] = path
    before, after = shared[shard], shared[shard + 1] if shard + 1 < len(shared) else -1
    earlier = set(trails[0][:before + 1])        # nodes that an earlier shard has
    later = set(trails[len(paths) - 1][:after + 1])  # nodes that go on in the next
    begins, first = {}, shard - 1
    for depth in range(before, -1, -1):
        while through[first] >= depth:
            first -= 1
        begins[trails[0][depth]] = first
    for node in later - earlier:
        begins[node] = shard

    children, leaves, saved = (array("q", bytes(8 * len(tree.turn))) for _ in range(3))
    # Nodes come after their parents, so this way back each node is complete in turn.
    for node in range(len(tree.turn) - 1, -1, -1):
        # Each node counts once: as a child and for its words where it begins, as a leaf where it ends.
        leaves[node] += tree.next[node] == 0 and node not in later
        saved[node] += (tree.members[node] - (node not in earlier)) * tree.words[node]
        if node:
            parent = tree.parent[node]
            children[parent] += node not in earlier
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]

    for node in range(len(tree.turn)):
        parent, (start, end) = tree.parent[node], tree.ends.get(node, (0, 0))
        ids = conv_ids[start:end]
        row = (begins.get(node), tree.depth[node], shard)
        above = (begins.get(parent), None if node == 0 or parent in begins else tree.least[parent])
        sums = (tree.least[node], tree.members[node], children[node], leaves[node], saved[node])
        if node not in begins:
            yield *row, 0, *above, *sums, hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
            continue
        for chunk in range(0, max(1, len(ids)), CHUNK):
            yield *row, chunk, *above, *(sums if chunk == 0 else (sums[0], 0, 0, 0, 0)), ",".join(map(str, ids[chunk:chunk + CHUNK]))


def _batches(rows: Iterable[tuple], names: list[str], size: int = 5000) -> Iterator[pa.RecordBatch]:
    """``rows`` of numbers with a text in the last place, as record batches."""
    types = [pa.int64()] * (len(names) - 1) + [pa.string()]
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*waiting), types)], names)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*waiting), types)], names)


def _schema(names: list[str]) -> str:
    return ", ".join(f"{name} long" for name in names[:-1]) + f", {names[-1]} string"


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, turns, words): the number and the words of each turn, in order."""
    text, role = (F.coalesce(name, F.lit("")) for name in ("text", "role"))
    known = materialise(turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("content"), word_count(text).alias("n_words")))
    numbers = assign_dense_ids(known.select("content").distinct(), ["content"], id_col="number")
    found = (known.join(numbers, "content").groupBy("conv_id")
                  .agg(F.sort_array(F.collect_list(F.struct("turn", "number", "n_words"))).alias("all")))
    if conversations is not None:
        every = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        found = every.join(found, "conv_id", "left")
    column = lambda name: F.coalesce(F.col(f"all.{name}"), F.array().cast("array<long>"))
    return found.select("conv_id", column("number").alias("turns"), column("n_words").alias("words"))


def _shared(a: Column, b: Column) -> Column:
    """How many elements two arrays begin with in common."""
    n = F.least(F.size(a), F.size(b))
    differs = F.array_position(F.zip_with(F.slice(a, F.lit(1), n), F.slice(b, F.lit(1), n), lambda x, y: x == y), False)
    return F.when(differs == 0, n).otherwise(differs - 1)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different beginning of a conversation.

    ``turns`` has conv_id, turn, role and text. ``conversations`` may name further
    conv_ids, those of conversations without a turn. Columns: conv_id (the smallest
    of the conversations that begin so), depth (turns in the beginning, 0 for the
    root), parent_conv_id, n_convs, n_children, n_leaves (childless nodes at or below
    this one), saved_tokens (words that need not be read again where conversations
    share them, at or below this one) and ends_sha256 (of the ids of those that
    end here, in order and joined by commas).

    Null roles and texts count as empty and null turns come first; equal turns of a
    conversation are put in a fixed order. Repeated rows are turns of their own. Rows
    without a conv_id are left out, and an empty table gives no rows. A conversation
    is held by one task as two numbers for each turn.
    """
    spark = turns.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The id parts groups of equal conversations, however large they are.
    sorted_ = materialise(_sequences(turns, conversations).repartitionByRange(ranges, "turns", "conv_id")
                          .sortWithinPartitions("turns", "conv_id").withColumn("task", F.spark_partition_id()))
    edges = sorted_.groupBy("task").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    edges = edges.withColumn("before", F.lag("last").over(Window.orderBy("task")))
    # Two numbers for each task, whatever it holds.
    rows = edges.select("task", F.coalesce(_shared(F.col("first"), F.col("before")), F.lit(-1)).alias("shared"),
                        _shared(F.col("first"), F.col("last")).alias("within")).orderBy("task").collect()
    shards, shared = {row["task"]: i for i, row in enumerate(rows)}, [row["shared"] for row in rows]
    through = [min(row["shared"], row["within"]) for row in rows]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_ids, paths, shard = array("q"), [], 0
        for batch in batches:
            for conv_id, sequence, words, task in zip(*(batch.column(i) for i in range(4))):
                shard, numbers = shards[task.as_py()], array("q", sequence.values.to_numpy().tobytes())
                if not paths or numbers != paths[-1][1]:
                    paths.append((len(conv_ids), numbers, array("q", words.values.to_numpy().tobytes())))
                conv_ids.append(conv_id.as_py())
        if paths:
            yield from _batches(_shard_nodes(shard, shared, through, conv_ids, paths), [*_PARTIAL, "ends"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged() -> Iterator[tuple]:
            name, done, digest, empty = None, [], hashlib.sha256(), True
            for batch in batches:
                for row in batch.to_pylist():
                    if name != (row["begins"], row["depth"]):
                        if name:
                            yield *done, digest.hexdigest()
                        name, done, digest, empty = (row["begins"], row["depth"]), [row[column] for column in _NODE], hashlib.sha256(), True
                    else:
                        done[4] = min(done[4], row["conv_id"])
                        done[5:] = [a + row[column] for a, column in zip(done[5:], _SUMS)]
                    if row["ends"]:
                        digest.update((row["ends"] if empty else "," + row["ends"]).encode())
                        empty = False
            if name:
                yield *done, digest.hexdigest()
        yield from _batches(merged(), [*_NODE, "ends_sha256"])

    nodes = materialise(sorted_.select("conv_id", "turns", "words", "task").mapInArrow(build, _schema([*_PARTIAL, "ends"])))
    opened = nodes.where(F.col("begins").isNotNull())
    # One row at a time goes into a node's sums and digest, in order of its shards.
    merged = materialise(opened.repartition("begins", "depth").sortWithinPartitions("begins", "depth", "shard", "chunk")
                               .mapInArrow(merge, _schema([*_NODE, "ends_sha256"])))
    closed = nodes.where(F.col("begins").isNull()).withColumnRenamed("ends", "ends_sha256").select(merged.columns)
    every = closed.unionByName(merged)
    parents = merged.select(F.col("begins").alias("parent_begins"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent"))
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS, "ends_sha256"]
    below = (every.where(F.col("parent_begins").isNotNull()).join(parents, ["parent_begins", "depth"])
                  .withColumn("parent_conv_id", F.col("parent")))
    return every.where(F.col("parent_begins").isNull()).select(columns).unionByName(below.select(columns))
