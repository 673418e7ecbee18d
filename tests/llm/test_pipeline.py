"""The pipeline from made-up documents to token ids."""

from __future__ import annotations

import random

import corpus_pipeline
from llm.corpora import ODD_TEXTS, SCHEMA


def test_stages_take_effect(spark, tmp_path):
    draw, rows = random.Random(5), []
    for i in range(300):
        lang, syllables = draw.choice([("en", ["the", "ing", "er", "on"]), ("ru", ["до", "ка", "мир", "ень"])])
        rows.append((i, " ".join("".join(draw.choices(syllables, k=3)) for _ in range(80)), lang, f"s{i % 4}", None))
    rows += [(300 + i, rows[i][1], rows[i][2], "s1", None) for i in range(50)]
    rows += [(400, rows[0][1] + " write to me@example.org", "en", "s1", None), (401, "12345 67890", "en", "s1", None), (None, "no id", None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before, docs = docs, stage(spark, docs, str(tmp_path))
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.schema.simpleString() == before.schema.simpleString(), name
        docs.write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        kept[name] = docs.collect()
    ids = {row["doc_id"] for row in kept["language identification"]}
    assert 401 not in ids and set(range(350)) | {400, None} <= ids
    assert {row["doc_id"] for row in kept["near duplicates"]} >= set(range(300)) | {None}
    assert not {row["doc_id"] for row in kept["near duplicates"]} & set(range(300, 350))
    assert not any("@" in row["text"] for row in kept["personal data"])
    assert len(kept["source mixing"]) > 1.3 * len(kept["personal data"])
    assert len(kept["token ids"]) == len(kept["source mixing"])
    assert all(row["ids"] for row in kept["token ids"])


def test_unlabelled_documents_stay(spark, tmp_path):
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate(["some words", "Добрый день", "123", None])], SCHEMA)
    assert {row["doc_id"] for row in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()} == {0, 1}


def test_odd_and_empty_tables(spark, tmp_path):
    odd = spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate(ODD_TEXTS)] * 2, SCHEMA)
    for name, docs in (("odd", odd), ("empty", odd.where("false"))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        assert corpus_pipeline.run(spark, f"{tmp_path}/{name}").columns == ["doc_id", "ids"]


def test_any_extra_columns(spark, tmp_path):
    from pyspark.sql import functions as F
    docs = spark.createDataFrame([(i, f"some words number {i} by a{i}@example.org " + "more " * i, "en", "s", None) for i in range(12)], SCHEMA)
    names = ["rejected", "gone", "copy", "in_doc", "in_text", "places", "place", "planned", "row", "n", "chosen", "number", "a.dot", "found spans"]
    odd = docs.withColumns({name: F.lit(name) for name in names})
    for name, stage in corpus_pipeline.STAGES[:4]:
        found = stage(spark, odd, str(tmp_path))
        assert found.columns == odd.columns, name
        assert all(row[-1] == "found spans" and row[-2] == "a.dot" for row in found.collect())


def test_rows_that_share_an_id_are_judged_by_their_texts(spark, tmp_path):
    rows = [(1, "123 456", None), (1, "clean words here", None), (2, "other words there", None), (2, "other words there", None), (3, "clean words here", None)]
    docs = spark.createDataFrame([(i, text, lang, None, None) for i, text, lang in rows], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert sorted((row["doc_id"], row["text"][:5]) for row in kept.collect()) == [(1, "clean"), (2, "other"), (2, "other"), (3, "clean")]
    alone = corpus_pipeline.keep_one_of_near_duplicates(spark, kept, str(tmp_path))
    assert sorted((row["doc_id"], row["text"][:5]) for row in alone.collect()) == [(1, "clean"), (2, "other")]
