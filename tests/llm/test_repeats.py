"""Long repeats against a search over all windows. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import time
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from schoolyard.llm import repeated_bytes, repeated_words, repeats
from schoolyard.operators.lineage import materialise
from llm.corpora import ODD_TEXTS, by_id, table


def _texts(signs: list[str], joint: str, seed: int, scale: int) -> list[str | None]:
    """Texts that share passages of many lengths, with changes and long runs."""
    draw = random.Random(seed)
    fresh = lambda n: [draw.choice(signs) for _ in range(n)]
    passages = [fresh(draw.randint(scale // 2, 4 * scale)) for _ in range(8)] + [[signs[0]] * (2 * scale), signs[:2] * scale, signs[:3] * scale]
    texts: list[str | None] = list(ODD_TEXTS)
    for _ in range(150):
        words = fresh(draw.randint(0, 2 * scale))
        for passage in draw.choices(passages, k=draw.randint(0, 3)):
            start, changed = draw.randrange(len(passage)), list(passage)
            if draw.random() < 0.4:
                changed[draw.randrange(len(changed))] = draw.choice(signs)
            words += changed[start if draw.random() < 0.5 else 0:] + fresh(draw.randint(0, scale))
        texts.append(joint.join(words))
    return texts + texts[-5:]


@pytest.mark.parametrize("n_signs", [2, 3, 30])
def test_equal_windows_have_equal_anchors(n_signs):
    draw = np.random.default_rng(n_signs)
    letters = repeats.mixed(np.arange(1, n_signs + 1, dtype=np.uint64))
    for _ in range(400):
        window = letters[draw.integers(0, n_signs, 50) * (draw.random(50) < draw.random())]
        found = set()
        for _ in range(4):
            before, after = (letters[draw.integers(0, n_signs, draw.integers(0, 70)) * (draw.random() < 0.7)] for _ in range(2))
            first, last, near, *_ = repeats.blocks(np.concatenate((before, window, after)), 50)
            at = np.flatnonzero((first <= len(before)) & (last >= len(before)))
            found.add(int(near[at[0]]))
        assert len(found) == 1


def test_removed_words_equal_plain_search(spark):
    texts = _texts([f"w{i}" for i in range(40)], " ", 3, 50)
    found = by_id(repeated_words.removal_report(table(spark, texts).withColumn("first", F.lit("a clashing name")).repartition(5)))
    seen: set[tuple[bytes, ...]] = set()
    n_removed = 0
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, window in enumerate(windows) if window in seen for j in range(50)}
        seen.update(windows)
        kept = b" ".join(word for k, word in enumerate(words) if k not in gone)
        assert tuple(found[i])[1:] == (len(words), len(gone), hashlib.sha256(kept).hexdigest()), i
        n_removed += len(gone)
    assert n_removed > 5000


def test_texts_that_share_an_id(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = table(spark, [passage, passage + " new", "short", passage]).withColumn("doc_id", F.expr("if(doc_id < 3, 1, 2)"))
    for report in (repeated_words.removal_report, repeated_bytes.removal_report):
        rows = report(docs).collect()
        assert sorted(row["doc_id"] for row in rows) == [1, 1, 1, 2]
        assert sum(row["n_removed"] for row in rows if row["doc_id"] == 1) == 0


def test_removed_bytes_equal_plain_search(spark):
    texts = _texts(list("abcdefghij ü"), "", 4, 100)
    found = by_id(repeated_bytes.removal_report(table(spark, texts).repartition(5)))
    seen: set[bytes] = set()
    n_removed = 0
    for i, text in enumerate(texts):
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        kept = bytes(byte for k, byte in enumerate(data) if k not in gone)
        n_spans = sum(k - 1 not in gone for k in gone)
        assert tuple(found[i])[1:] == (len(data), len(gone), n_spans, hashlib.sha256(kept).hexdigest()), i
        n_removed += len(gone)
    assert n_removed > 5000


def test_texts_are_read_once_for_each_step(spark):
    texts = [text for text in _texts(list("abcdefghij"), "", 4, 100) if text]
    n_read = spark.sparkContext.accumulator(0)

    def counted(text: bytes) -> np.ndarray:
        n_read.add(1)
        return repeated_bytes.byte_hashes(text)

    docs = table(spark, texts).select("doc_id", F.col("text").cast("binary").alias("text"))
    assert repeats.repeated_windows(docs, counted, 100, within=True).collect()
    assert len(texts) < n_read.value <= (1 + len(repeats.PARTS)) * len(texts)


def test_finished_shuffles_leave_the_disk(spark):
    root = Path(os.environ.get("SPARK_LOCAL_DIRS") or spark.sparkContext.getConf().get("spark.local.dir", "/tmp"))
    files = lambda: set(root.glob("blockmgr-*/*/shuffle_*.data"))
    dealt = spark.range(1000).repartition(4, "id")
    before = files()
    kept = materialise(dealt)
    assert files() - before
    before = files()
    freed = materialise(dealt, free=True)
    until = time.time() + 20
    while files() - before and time.time() < until:
        time.sleep(0.1)
    assert not files() - before
    assert kept.count() == freed.count() == 1000


def test_long_texts_are_cut_into_stretches(spark, monkeypatch):
    monkeypatch.setattr(repeats, "STRETCH", 70)
    letters = "".join(random.Random(1).choices("abcdef", k=700))
    tokens = repeated_bytes.byte_hashes(letters.encode())
    found = [(start + a, start + b) for start, part in repeats._stretches(tokens, 100) for a, b in zip(*repeats.blocks(part, 100)[:2])]
    assert [k for a, b in found for k in range(a, b + 1)] == list(range(601))


def test_odd_tables(spark):
    text = " ".join(map(str, range(60)))
    docs = table(spark, [text, text])
    odd = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    found = sorted((-1 if row["doc_id"] is None else row["doc_id"], row["n_removed"]) for row in repeated_words.removal_report(odd).collect())
    assert found == [(-1, 0), (-1, 0), (0, 0), (0, 0), (1, 60), (1, 60)]
    assert repeated_words.removal_report(docs.where("false")).count() == 0
