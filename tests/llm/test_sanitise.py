"""Spans of personal data against Python's patterns. All data are made up."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from schoolyard.llm import sanitise
from llm.corpora import ODD_TEXTS, by_id, table


def _luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain(text: str) -> list[str]:
    digits = lambda value: re.sub("[^0-9]", "", value)
    kinds = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(digits(v)) <= 19 and _luhn(digits(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15),
    )
    return [f"{name}:{m.start()}:{m.end()}" for name, pattern, valid in kinds for m in re.finditer(pattern, text) if valid(m[0])]


def _texts() -> list[str | None]:
    draw = random.Random(9)
    parts = ["a", "b.c", "@", "x@y.zz", "1.2.3.4", ".", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+49 (30) 123-4567", "+", "7", "0",
             " ", " ", "é😀", "-", "_", "%", "378282246310005", "0001.02.3.255", "\n"]
    return ODD_TEXTS + ["".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(1500)] + ["7 " * 20_000, "a." * 20_000 + "@", "1." * 3000]


def test_spans_equal_plain_patterns(spark):
    texts = _texts()
    found = by_id(sanitise.span_report(sanitise.find_personal_data(table(spark, texts).withColumn("spans", F.lit("a clashing name")))))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans = _plain(text or "")
        row = found[i]
        base = [span for span in row["spans"].split(",") if span and not span.startswith("term")]
        assert base == spans, repr(text)
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [sum(s.startswith(kind) for s in spans) for kind in ("email", "ip", "card", "phone")]


def test_disclosing_words(spark):
    """A nickname that only occurs beside one address discloses it; common
    words do not, and copies of one passage prove nothing."""
    texts = [f"message number {i} from Zaphrodel <zaph@example.org> about topic {i}" for i in range(6)]
    texts += [f"message number {i} from nobody about another topic" for i in range(60)] + ["copied words by Quillbert quill@example.org"] * 9
    docs = table(spark, texts)
    found = by_id(sanitise.span_report(sanitise.find_personal_data(docs)))
    assert all("term:" in found[i]["spans"] and found[i]["spans"].count("term") == 1 for i in range(6))
    start, end = map(int, found[3]["spans"].split("term:")[1].split(":"))
    assert texts[3][start:end] == "Zaphrodel"
    assert not any("term" in found[i]["spans"] for i in range(6, len(texts)))
    clean = by_id(sanitise.sanitise(docs))
    assert clean[3]["text"] == "message number 3 from  <[EMAIL]> about topic 3"
    assert clean[70]["text"] == "copied words by Quillbert [EMAIL]" and clean[20]["text"] == texts[20]
    general = by_id(sanitise.sanitise(docs, remove_at=2.0))
    assert general[3]["text"] == "message number 3 from [TERM] <[EMAIL]> about topic 3"


def test_words_that_disclose_a_shared_part(spark):
    """Addresses that occur once each: a firm's name that only stands beside those of
    its own domain or network gives them away."""
    texts = [f"note {i} for Quibblecorp from <p{i}@quibble.example> to all" for i in range(5)]
    texts += [f"note {i} on host Zorbnet at 10.20.30.{i} to all" for i in range(5)]
    texts += [f"note {i} for nobody on host from <p{i}@site{i}.example> at no one to all" for i in range(80)]
    clean = by_id(sanitise.sanitise(table(spark, texts), remove_at=2.0))
    assert [clean[i]["text"] for i in range(5)] == [f"note {i} for [TERM] from <[EMAIL]> to all" for i in range(5)]
    assert [clean[i]["text"] for i in range(5, 10)] == [f"note {i} on host [TERM] at [IP] to all" for i in range(5)]
    assert clean[40]["text"] == "note 30 for nobody on host from <[EMAIL]> at no one to all"


def test_repeated_rows_change_nothing(spark):
    texts = [f"message {i} from Zaphrodel <zaph@example.org> about {i}" for i in range(6)] + [f"message {i} from nobody" for i in range(60)]
    docs = table(spark, texts)
    once = {row["doc_id"]: row["text"] for row in sanitise.sanitise(docs).collect()}
    often = sanitise.sanitise(docs.union(docs).union(docs).union(docs)).collect()
    assert "Zaphrodel" not in once[2] and len(often) == 4 * len(texts)
    assert all(row["text"] == once[row["doc_id"]] for row in often)


def test_disclosing_words_far_from_the_entity(spark):
    """A disclosing word is marked wherever it stands, also in a text without
    the address; as part of an address it is no word of its own."""
    filler = "plain words without any meaning " * 5
    texts = [f"letter {i} by Zaphrodel <zaph@example.org> on matter {i}. {filler}😀 Then ZAPHRODEL left, zaphrodel@example.com stayed" for i in range(6)]
    texts += [f"letter {i} by nobody on another matter. {filler}Then they left and stayed" for i in range(90)] + ["Zaphrodel"]
    docs = table(spark, texts)
    clean = by_id(sanitise.sanitise(docs, remove_at=2.0))
    assert clean[2]["text"] == f"letter 2 by [TERM] <[EMAIL]> on matter 2. {filler}😀 Then [TERM] left, [EMAIL] stayed"
    assert clean[96]["text"] == "[TERM]" and clean[50]["text"] == texts[50]


def test_short_names_and_names_with_digits(spark):
    """Neither length nor form keeps a word from disclosing an address; short
    words and numbers that also stand elsewhere do not."""
    names = ["Lee", "Li", "王伟", "김민준", "jsmith42", "हिन्दी"]
    texts = [f"in {i} of 42 letters {name} <n{k}@example.org> is on it {i}" for k, name in enumerate(names) for i in range(4)]
    texts += [f"in {i} of 42 letters no one is on it {i}" for i in range(200)]
    clean = by_id(sanitise.sanitise(table(spark, texts), remove_at=2.0))
    assert [clean[i]["text"] for i in range(24)] == [f"in {i % 4} of 42 letters [TERM] <[EMAIL]> is on it {i % 4}" for i in range(24)]
    assert all(clean[i]["text"] == texts[i] for i in range(24, len(texts)))


def test_odd_tables(spark):
    docs = table(spark, [*ODD_TEXTS, "call +1 202 555 0100 111"])
    odd = docs.union(docs).withColumn("doc_id", F.when(F.col("doc_id") > 3, F.col("doc_id")))
    clean = sanitise.sanitise(odd)
    assert clean.columns == docs.columns and clean.count() == odd.count()
    assert clean.where("text LIKE 'call [PHONE]%'").count() == 2
    assert clean.where("text IS NULL").count() == 2
    assert sanitise.sanitise(docs.where("false")).count() == 0
