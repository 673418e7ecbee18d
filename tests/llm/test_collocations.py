"""Phrases and their scores against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from schoolyard.llm import collocations
from llm.corpora import ODD_TEXTS, table


def _plain(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[()] += len(words)
            for width in (1, 2, 3):
                own.update(tuple(words[i:i + width]) for i in range(len(words) - width + 1))
    result = []
    for lang, own in counts.items():
        frequent = {phrase: a for phrase, a in own.items() if len(phrase) > 1 and a >= least}
        kept = []
        for phrase, a in frequent.items():
            if any(len(other) > len(phrase) and phrase in (other[:2], other[1:]) and 100 * n >= 50 * a for other, n in frequent.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        result += [(lang, rank, name.decode(), -a, left, right, own[()], -score) for rank, (score, a, name, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(result)


def _rows() -> list[tuple[str | None, str | None]]:
    """Made-up texts: few words in many orders, set phrases and odd ones."""
    draw = random.Random(4)
    words = ["New", "york", "CITY", "of", "the", "naïve", "мир", "a\u0000b", "x\u001cy", "É"]
    rows: list[tuple[str | None, str | None]] = [(text, lang) for text in ODD_TEXTS for lang in ("en", None)]
    for i in range(400):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", ".\n", "\u000b"]) for _ in range(draw.randint(0, 40)))
        rows.append((text + "for the time being", draw.choice(["en", "en", "fr", None])))
    return rows


def test_equals_plain_counting(spark, monkeypatch):
    rows = _rows()
    docs = spark.createDataFrame([(i, text, lang, "a clashing name") for i, (text, lang) in enumerate(rows)], "doc_id long, text string, lang string, phrase string")
    for top in (2000, 7):
        found = sorted(map(tuple, collocations.collocations(docs.repartition(5), top=top).collect()))
        assert found == _plain(rows, 10, top)
    assert any(len(row[2].split()) == 3 for row in found)


def test_small_indexes_add_up_to_the_same(spark, monkeypatch):
    monkeypatch.setattr(collocations, "INDEXED", 500)
    monkeypatch.setattr(collocations, "ADDED", 300)
    rows = _rows()
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, collocations.collocations(docs.repartition(2)).collect())) == _plain(rows, 10, 2000)


def test_more_text_is_added_up_by_more_tasks(spark):
    # Long words, so that much text has few phrases.
    texts = lambda n: spark.range(n).select(F.lit("en").alias("lang"), F.repeat(F.lit("w" * 999 + " "), 1000).alias("text"))
    tasks = [collocations.count_phrases(texts(n), 10).rdd.getNumPartitions() for n in (1, 100, 200)]
    assert tasks[0] == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert tasks[0] < tasks[1] < tasks[2]


def test_no_rows_and_rare_phrases(spark):
    docs = table(spark, ["one two"] * 9)
    assert collocations.collocations(docs).count() == 0
    assert collocations.collocations(docs.where("false")).count() == 0
    more = docs.union(docs.limit(1)).withColumn("lang", F.lit(None).cast("string"))
    assert [tuple(row) for row in collocations.collocations(more).collect()] == [("und", 1, "one two", 10, 10, 10, 20, 1_000_000)]


def test_wide_ids_sort_like_narrow_ones():
    import numpy as np
    symbols = np.random.default_rng(1).integers(0, 40, 3000)
    symbols[-1] = 0
    wide = np.where(symbols > 0, symbols + (1 << 22), 0)
    narrow = collocations._order(symbols)
    keys = lambda order, of: [tuple(np.append(of, [0, 0])[i:i + 3]) for i in order]
    assert keys(narrow, symbols) == [tuple(v - (1 << 22) if v else v for v in key) for key in keys(collocations._order(wide), wide)]
