"""Held-out accuracy of the byte network and its defined odd cases."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from schoolyard.llm import language
from llm.corpora import ODD_TEXTS, SCHEMA, by_id, table

#: Syllables of three made-up languages.
SYLLABLES = {"aa": ["the", "ing", "er", "an", "on"], "bb": ["sch", "ung", "er", "ein", "ü"], "cc": ["до", "брый", "день", "ка", "мир"]}


def _corpus(spark):
    draw, rows = random.Random(8), []
    for i in range(900):
        lang = draw.choice(["aa"] * 8 + ["bb"] * 3 + ["cc"])
        words = ["".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(draw.randint(3, 200))]
        rows.append((i, " ".join(words), lang, None, None))
    return spark.createDataFrame(rows, SCHEMA)


def test_held_out_accuracy(spark):
    docs = _corpus(spark)
    found = language.predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").collect()
    held = [row for row in found if row["held_out"]]
    assert len(found) == 900 and 120 < len(held) < 240
    assert np.mean([row["lang"] == row["lang_pred"] for row in held]) > 0.97
    assert all(0 <= row["score"] <= 1 for row in found)


def test_windows_cover_the_text():
    for n in (0, 1, 255, 256, 257, 509, 510, 3000):
        text = bytes(1 + i % 250 for i in range(n))
        grams = {bytes(window[i:i + 4]) for window in language.windows_of(text) for i in range(253)}
        assert {text[i:i + 4] for i in range(n - 3)} <= grams


def test_odd_tables(spark):
    docs = table(spark, ODD_TEXTS, lang="aa").union(table(spark, ["12 34", None])).withColumn("score", F.lit("a clashing name"))
    found = language.predict_languages(docs).collect()
    assert len(found) == len(ODD_TEXTS) + 2
    assert [row["lang_pred"] for row in found[:4]] == ["und", "und", "und", "aa"]
    assert [row["lang_pred"] for row in found[-2:]] == ["und", "und"]
    assert {row["lang_pred"] for row in by_id(language.predict_languages(table(spark, ["no labels"]))).values()} == {"und"}
    assert language.predict_languages(docs.where("false")).count() == 0
