"""The trie of conversations against a plain one."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from schoolyard.llm.prefix_trie import TurnTree, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node from the sets of conversations that begin alike."""
    nodes: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {node: [other for other in nodes if len(other) == len(node) + 1 and other[:-1] == node] for node in nodes}

    def below(node: tuple) -> tuple[int, int]:
        found = [below(child) for child in children[node]]
        own = (len(nodes[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        return sum(n for n, _ in found) or 1, own + sum(saved for _, saved in found)

    return {(min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children[node]), *below(node),
             hashlib.sha256(",".join(str(i) for i in sorted(members) if len(conversations[i]) == len(node)).encode()).hexdigest())
            for node, members in nodes.items()}


def _conversations() -> dict[int, list[tuple[str, str]]]:
    """Made-up chats: a few common turns, many copies of one chat, a long one and one without turns."""
    draw = random.Random(5)
    found = {i: [(draw.choice(["user", "assistant"]), draw.choice(["hi", "tell me more", "no", ""])) for _ in range(draw.randint(1, 5))]
             for i in range(300)}
    found |= {i: [("user", "hi"), ("assistant", "hello there")] for i in range(1000, 3500)}
    found |= {5000: [("user", "again and again")] * 90, 5001: [("user", "again and again")] * 80 + [("user", "stop")], 5002: []}
    return found


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_equals_plain_trie_however_it_is_cut(spark, ranges):
    conversations = _conversations()
    rows = [(i, turn, role or None, text or None) for i, turns in conversations.items() for turn, (role, text) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).withColumn("depth", F.lit("a clashing name"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        found = prefix_trie(turns, spark.createDataFrame([(i,) for i in conversations], "conv_id long")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == _plain(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 5, "user", "later"), (1, 5, "user", "later"), (None, 1, "user", "lost"), (2, 1, None, None)]
    found = {(row["conv_id"], row["depth"]): row for row in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {(1, 0), (1, 1), (1, 2), (1, 3), (2, 1)}
    assert found[1, 0]["n_leaves"] == 2 and found[1, 0]["n_children"] == 2
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_median_insertion_keeps_the_search_short():
    tree = TurnTree()
    from schoolyard.llm.prefix_trie import _medians
    for i in _medians(1000):
        tree.add([i], [1], (i, i + 1), i)
    at, steps = tree.next[0], 0
    while tree.larger[at]:
        at, steps = tree.larger[at], steps + 1
    assert steps <= 10
