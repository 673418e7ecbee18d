"""The quality classifier: held-out accuracy, plain scoring and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from schoolyard.llm import classifier
from llm.corpora import ODD_TEXTS, by_id, table


def _documents(spark, n: int = 1500):
    """Made-up texts: sentences, and four kinds of junk from the same words."""
    draw = random.Random(8)
    syllables = ["ta", "re", "mi", "so", "lu", "ne"]
    word = lambda: "".join(draw.choice(syllables) for _ in range(draw.randint(1, 4)))
    junk = [lambda ws: " | ".join(ws), lambda ws: " ".join(w.upper() + "!!" for w in ws), lambda ws: " ".join([ws[0]] * len(ws)), lambda ws: "$$ ".join(ws)]
    rows, labels = [], []
    for i in range(n):
        words, good = [word() for _ in range(draw.randint(10, 80))], int(draw.random() < 0.7)
        rows.append(" ".join(words).capitalize() + "." if good else draw.choice(junk)(words))
        labels.append((i, good))
    return table(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int")


def test_right_on_documents_it_never_saw(spark):
    docs, labels = _documents(spark)
    found = by_id(classifier.predict_quality(docs, labels))
    unseen = [(row["quality"], found[row["doc_id"]]) for row in labels.collect() if found[row["doc_id"]]["held_out"]]
    assert len(unseen) > 200
    assert sum(good == row["predicted"] for good, row in unseen) / len(unseen) > 0.97
    assert all(row["predicted"] == (row["score"] >= 0.3) and 0 <= row["score"] <= 1 for row in found.values())
    # The same tables in another order give the same scores.
    again = by_id(classifier.predict_quality(docs.repartition(7), labels.repartition(3)))
    assert {i: row["score"] for i, row in found.items()} == {i: row["score"] for i, row in again.items()}


def test_score_is_the_dot_product():
    features, model = classifier.TextFeatures(), classifier.QualityModel()
    texts = [features.of(text) for text in (b"a b c", b"a a a a", b"", b"x")]
    model.train(texts, [1, 0, 1, 0])
    for text in texts:
        total = model.weights[-1] + sum(model.weights[place] * 10 / len(text) for place in text)
        assert math.isclose(model.score(text), 1 / (1 + math.exp(-total)), rel_tol=1e-5)
    assert len(features.of(b"one two three")) == 3 + 2 + 3 + 2
    assert np.array_equal(features.of(b"one\ttwo\n"), features.of(b" one two"))


def test_odd_rows_and_no_labels(spark):
    docs = table(spark, ODD_TEXTS).withColumn("score", F.lit("a clashing name")).withColumn("good", F.lit(1))
    docs = docs.union(docs.limit(2)).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    labels = spark.createDataFrame([(5, None), (None, 1), (6, 0), (6, 0), (7, 1), (999, 1)], "doc_id long, quality int")
    found = classifier.predict_quality(docs, labels).collect()
    assert len(found) == len(ODD_TEXTS) + 3
    assert {row["score"] for row in classifier.predict_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert classifier.predict_quality(docs.where("false"), labels).count() == 0
