"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from schoolyard.llm import simhash
from llm.corpora import ODD_TEXTS, by_id, table


def _plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _plain_components(prints: dict[int, int]) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def _texts() -> list[str | None]:
    """Made-up texts: long ones with a few changed words each, and odd ones."""
    draw = random.Random(3)
    texts: list[str | None] = list(ODD_TEXTS)
    for _ in range(6):
        words = [f"w{draw.randrange(5000)}" for _ in range(600)]
        for _ in range(12):
            changed = list(words)
            for _ in range(draw.randint(0, 4)):
                changed[draw.randrange(600)] = "changed"
            texts.append(" ".join(changed))
    return texts


def test_golay_neighbours_share_a_codeword():
    draw = random.Random(1)
    for _ in range(300):
        word = draw.getrandbits(21)
        other = word ^ 1 << draw.randrange(21) ^ 1 << draw.randrange(21) if draw.random() < 0.8 else word ^ 1
        if (word ^ other).bit_count() <= 2:
            a, b = simhash.codewords(np.array([word, other]), 21)
            assert set(a[a >= 0]) & set(b[b >= 0])
            assert len(set(a[a >= 0])) <= 6


def test_near_duplicates_equal_all_pairs(spark):
    texts = _texts()
    docs = table(spark, texts, first=7).withColumn("bits", F.lit("a clashing name")).repartition(4)
    found = by_id(simhash.near_duplicates(docs))
    prints = {7 + i: _plain_fingerprint(text) for i, text in enumerate(texts)}
    assert {i: int(row["fingerprint"], 16) for i, row in found.items()} == prints
    components = _plain_components(prints)
    assert len(set(components.values())) < len(set(prints.values()))
    assert {i: row["component_id"] for i, row in found.items()} == components


def test_missing_ids_repeats_and_no_rows(spark):
    docs = table(spark, ["a b c d", "a b c d", "other words here"])
    odd = docs.union(docs).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    found = sorted(tuple(row) for row in odd.transform(simhash.near_duplicates).select(F.coalesce("doc_id", F.lit(-1)), "component_id").collect())
    assert found == [(-1, 0), (0, 0), (0, 0), (1, 0), (1, 0), (2, 2), (2, 2)]
    assert simhash.near_duplicates(docs.where("false")).count() == 0
