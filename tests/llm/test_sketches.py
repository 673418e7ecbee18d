"""Threshold sketches against exact shingle sets."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from schoolyard.llm import sketches
from llm.corpora import ODD_TEXTS, by_id, table


def _texts() -> list[str | None]:
    draw = random.Random(2)
    return ODD_TEXTS + [" ".join(f"w{draw.randrange(900)}" for _ in range(draw.choice([1, 4, 20, 3000]))) for _ in range(40)]


def _share(a: str, b: str) -> float:
    """The exact share of the smaller text's five-word shingles in the other."""
    a, b = ({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if (words := text.split()) else set() for text in (a, b))
    return 1.0 if a == b else len(a & b) / min(len(a), len(b)) if a and b else 0.0


def test_edit_report(spark):
    texts = _texts()
    found = by_id(sketches.edit_report(table(spark, texts).withColumn("given", F.lit("a clashing name")).repartition(4)))
    assert len(found) == len(texts)
    for i, row in found.items():
        text, following = texts[i] or "", texts[i - 1] or ""
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert row["n_chars"] == len(text)
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        if "\x1c" not in text + edited:
            assert row["near_edited"] == pytest.approx(_share(text, edited), abs=0.12)
        assert 0 <= row["near_next"] <= 1
    assert found[5]["fingerprint"] == found[12]["fingerprint"]


def test_short_text_inside_a_long_one(spark):
    long = " ".join(f"w{i}" for i in range(20_000))
    short = " ".join(f"w{i}" for i in range(4_000, 6_000))
    pair = table(spark, [long]).crossJoin(table(spark, [short]).select(F.col("text").alias("other")))
    both = sketches.with_sketch(sketches.with_sketch(pair, "text", "a"), "other", "b")
    assert both.select(sketches.containment(F.col("a"), F.col("b"))).first()[0] == 1


def test_sentences_inside_a_long_text(spark):
    """Texts of 14 words that all stand in one long text, and as many that do not."""
    long = " ".join(f"w{i}" for i in range(20_000))
    parts = [" ".join(f"{kind}{i}" for i in range(at, at + 14)) for kind in "wv" for at in range(0, 8000, 200)]
    pairs = table(spark, parts).crossJoin(table(spark, [long]).select(F.col("text").alias("other")))
    both = sketches.with_sketch(sketches.with_sketch(pairs, "text", "a"), "other", "b")
    likeness = {row["doc_id"]: row["likeness"] for row in both.select("doc_id", sketches.containment(F.col("a"), F.col("b")).alias("likeness")).collect()}
    assert [likeness[i] for i in range(80)] == [1.0] * 40 + [0.0] * 40


def test_repetitive_texts_keep_all_shingles(spark):
    """Long texts of a few words over and over differ from each other and from
    an empty text."""
    texts = [" ".join([f"a{i} b{i} c{i}"] * 100) for i in range(40)]
    found = sketches.with_sketch(table(spark, texts), "text", "sketch").collect()
    assert all(len(row["sketch"]) == 3 for row in found)
    assert len({tuple(row["sketch"]) for row in found}) == len(texts)


def test_no_text_with_words_has_an_empty_sketch(spark):
    """Some 3 of these 20,000 texts have no hash below the threshold."""
    docs = table(spark, [" ".join(f"w{i}x{k}" for k in range(69)) for i in range(20_000)])
    assert sketches.with_sketch(docs, "text", "sketch").agg(F.min(F.size("sketch"))).first()[0] > 0


def test_odd_tables(spark):
    docs = table(spark, ["some words", "more"])
    assert sketches.edit_report(docs.where("false")).count() == 0
    assert sketches.edit_report(docs.limit(1)).first()["near_next"] == 1
    odd = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert sketches.edit_report(odd).count() == 2
