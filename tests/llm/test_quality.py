"""Text statistics against plain counts, and rules learned from labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from schoolyard.llm import quality
from llm.corpora import ODD_TEXTS, by_id, table


def _plain(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_plain_counts(spark):
    draw = random.Random(4)
    texts = ODD_TEXTS + ["".join(draw.choices(["a ", "b ", "c\n", "#x ", "d\t", "\n"], k=draw.randint(1, 90))) for _ in range(150)] + ["w " * 5000]
    found = by_id(quality.text_statistics(table(spark, texts).withColumn("words", F.lit("a clashing name"))))
    for i, text in enumerate(texts):
        assert tuple(found[i])[1:6] == _plain(text or ""), repr(text)


def test_learned_rules_find_bad_texts(spark):
    """Made-up prose, part of it shouted or strewn with signs."""
    draw = random.Random(6)
    texts, labels = [], []
    for i in range(1200):
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) for _ in range(draw.randint(20, 60))]
        kind = draw.choice(["prose"] * 4 + ["shout", "signs"])
        texts.append(" ".join({"prose": words, "shout": [word.upper() for word in words], "signs": [word + "**" for word in words]}[kind]))
        labels.append((i, int(kind == "prose") if i % 2 else None))
    docs, known = table(spark, texts), spark.createDataFrame(labels, "doc_id long, quality int")
    found = by_id(quality.judge_quality(docs, known))
    wrong = sum(found[i]["kept"] != (texts[i] == texts[i].lower() and "*" not in texts[i]) for i in found)
    assert wrong <= 6
    assert {row["rule"] for row in found.values()} > {None, 1}


def test_odd_tables_and_no_labels(spark):
    docs, none = table(spark, ODD_TEXTS), spark.createDataFrame([], "doc_id long, quality int")
    found = quality.judge_quality(docs.union(docs.withColumn("doc_id", F.lit(None).cast("long"))), none)
    assert found.count() == 2 * len(ODD_TEXTS)
    assert found.where("kept = base_failed").count() == 0
    assert quality.judge_quality(docs.where("false"), none).count() == 0
