"""Word targets and places in training against plain calculations."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from schoolyard.llm import mixing
from llm.corpora import ODD_TEXTS, SCHEMA, table


def _plain_targets(sizes: dict, weights: list[float], share: float, most: float) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    target, left, free = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while free:
        level = left / sum(weight[name] for name in free)
        full = {name for name in free if weight[name] * level > most * sizes[name]}
        for name in full or free:
            target[name] = most * sizes[name] if full else weight[name] * level
        left -= sum(target[name] for name in full)
        free = free - full if full else set()
    return target


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "word " * (1 + i * i % 90), "en", [None, "b", "é", "a", "c", "Z"][i % 13 % 6], None) for i in range(700)]
    return spark.createDataFrame(rows + [(700, None, None, None, None), (701, "", None, "empty", None)], SCHEMA).repartition(3)


def test_plan_meets_targets(docs):
    plan = docs.withColumn("size", F.lit("a clashing name")).transform(mixing.mixing_plan).join(docs.select("doc_id", "source"), "doc_id").collect()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for row in plan:
        size[row["source"]] += row["size"]
        taken[row["source"]] += row["taken"]
        target[row["source"]] = row["target"]
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert all(0 <= place <= 1 for place in row["places"]) and sorted(row["places"]) == row["places"]
    assert len(plan) == 702
    assert target == pytest.approx(_plain_targets(size, [5, 2, 1], 1.5, 2))
    assert all(abs(taken[name] - target[name]) <= 1 for name in target)
    assert all(row["source_size"] == size[row["source"]] for row in plan)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))


def test_places_follow_the_curve(spark):
    """A source that grows from nothing has a quarter of its words in the first
    half of training; one that is cut off has all of them there."""
    texts = ["word " * 10] * 400
    docs = table(spark, texts, source="grows").union(table(spark, texts, first=400, source="stops"))
    curves = (((0.0, 0.0), (1.0, 2.0)), ((0.0, 1.0), (0.5, 1.0), (0.5, 0.0), (1.0, 0.0)))
    places = mixing.mixing_plan(docs, curves, share=1.0).select("doc_id", F.explode("places").alias("place")).collect()
    grows = [row["place"] for row in places if row["doc_id"] < 400]
    assert sum(place < 0.5 for place in grows) / len(grows) == pytest.approx(0.25, abs=0.02)
    assert all(row["place"] <= 0.5 for row in places if row["doc_id"] >= 400)


def test_mix_repeats_whole_documents_and_reruns_agree(docs):
    first, again = ([tuple(row) for row in mixing.mix(part).collect()] for part in (docs, docs.repartition(5)))
    assert sorted(first, key=str) == sorted(again, key=str)
    words = sum(len(row[1].split()) for row in first)
    assert words == pytest.approx(1.5 * sum(len((row["text"] or "").split()) for row in docs.collect()), rel=0.02)


def test_odd_tables(spark):
    docs = table(spark, ODD_TEXTS)
    odd = docs.union(docs).withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id")))
    assert mixing.mixing_plan(odd).count() == 2 * len(ODD_TEXTS)
    assert mixing.mix(odd).columns == docs.columns
    assert mixing.mixing_plan(docs.where("false")).count() == mixing.mix(docs.where("false")).count() == 0
    assert [row["taken"] for row in mixing.mixing_plan(table(spark, [None, ""])).collect()] == [0, 0]
