"""Token ids against the public libraries, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import time
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from schoolyard.llm import bpe, token_files
from schoolyard.llm.pieces import SPLIT_PATTERN
from llm.corpora import ODD_TEXTS, by_id, table

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS, TOKENIZER = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "byte_bpe_50k.json")


def _mixed_texts() -> list[str]:
    """Made-up texts of random signs, blanks and letters."""
    draw = random.Random(5)
    signs = [" ", " ", " ", "\n", "\t", "a", "The", "ing", "é", "'s", "'", "7", "42", "!", ",", "**.", "。", " ", "\x1c", "😀", "ß"]
    return ["".join(draw.choices(signs, k=draw.randint(0, 60))) for _ in range(1500)]


@pytest.fixture(scope="module")
def reference():
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_codec_equals_the_library(reference):
    codec = bpe.codec(RANKS)
    texts = [text or "" for text in ODD_TEXTS] + _mixed_texts()
    for text, decimal in zip(texts, codec.encode_decimal(texts)):
        ids = codec.encode(text)
        assert decimal == " ".join(map(str, ids)).encode()
        assert ids == reference.encode_ordinary(text), repr(text)
        assert codec.decode(ids).decode() == text


def test_very_long_words(reference):
    """Made-up words of one letter, of few letters and of many."""
    draw, codec = random.Random(2), bpe.codec(RANKS)
    for signs in ("a", "ab", "theingr", "äöé", "".join(map(chr, range(97, 123)))):
        for n in (199, 201, 202, 3000):
            word = "".join(draw.choices(signs, k=n))
            assert codec.encode(word) == reference.encode_ordinary(word)
    word = "".join(draw.choices("theingrosa", k=1_000_000)).encode()
    begun = time.process_time()
    assert codec.decode(codec.merge(word)) == word
    assert time.process_time() - begun < 60


def test_memory_limit_changes_nothing():
    codec = bpe.BytePairCodec(RANKS)
    codec.memory.limit = 3
    texts = [text or "" for text in ODD_TEXTS]
    assert [codec.encode(text) for text in texts] == [bpe.codec(RANKS).encode(text) for text in texts]
    assert len(codec.memory) <= 2 * max(len(text.split(" ")) for text in texts)


def test_digests_and_round_trip(spark, reference):
    docs = table(spark, ODD_TEXTS)
    found = by_id(bpe.token_digests(docs, RANKS))
    assert len(found) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        ids = reference.encode_ordinary(text or "")
        assert found[i]["n_tokens"] == len(ids)
        assert found[i]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    back = by_id(bpe.decode_documents(bpe.encode_documents(docs, RANKS), RANKS))
    assert {i: row["text"] for i, row in back.items()} == {i: text or "" for i, text in enumerate(ODD_TEXTS)}


def test_empty_table_has_no_tokens(spark, tmp_path):
    docs = table(spark, ODD_TEXTS).where("false")
    assert bpe.token_digests(docs, RANKS).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(docs, TOKENIZER, str(tmp_path), 2)).count() == 0


def test_token_files(spark, tmp_path):
    texts = ODD_TEXTS + _mixed_texts()[:300]
    docs = table(spark, texts).orderBy(F.rand(1)).repartition(5).withColumn("start", F.lit("a clashing name"))
    parts = token_files.write_token_files(docs, TOKENIZER, str(tmp_path / "out"), end_id=2, length=8)
    found = by_id(token_files.read_token_files(parts))
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(found[i])[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), repr(text)
        start += len(ids)
    for part in parts.collect():
        reader = token_files.open_sequences(f"{part['path']}.ids.arrow")
        masks = [reader.get_batch(k).column(1) for k in range(reader.num_record_batches)]
        assert all(len(mask) == token_files.BATCH for mask in masks[:-1])
        assert sum(sum(mask.values.to_pylist()) for mask in masks) == part["n_ids"]


def test_rows_without_an_id_and_repeated_rows(spark, tmp_path):
    docs = table(spark, ["one text", "one text"]).withColumn("doc_id", F.lit(None).cast("long")).union(table(spark, ["b"]).union(table(spark, ["b"])))
    assert bpe.token_digests(docs, RANKS).count() == 4
    found = token_files.read_token_files(token_files.write_token_files(docs, TOKENIZER, str(tmp_path), 2)).orderBy("start").collect()
    assert [row["doc_id"] for row in found] == [None, None, 0, 0]
