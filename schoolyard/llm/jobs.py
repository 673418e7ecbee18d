"""One function per corpus job, taking (spark, folder) with standard settings.

``folder`` holds the tables as ``{name}.parquet``. Tokenizer files come from
the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..session import work_dir
from . import bpe, classifier, collocations, language, mixing, quality, repeated_bytes, repeated_words, sanitise, simhash, sketches, token_files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles are linked
    by at most two differing bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as files of token sequences and list what a reader
    finds in them."""
    parts = token_files.write_token_files(
        _table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), work_dir(spark, "tokens"), end_id=2)
    return token_files.read_token_files(parts)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return bpe.token_digests(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from every document for a mix of one and a half times the
    corpus in which no source is read more than twice."""
    return mixing.mixing_plan(_table(spark, folder, "documents"), share=1.5, most=2.0)


def half_edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, before and after half of each is edited."""
    return sketches.edit_report(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    return language.predict_languages(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    return quality.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data, and words that disclose it, in every document."""
    return sanitise.span_report(sanitise.find_personal_data(_table(spark, folder, "documents")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words to remove as part of 50-word passages of earlier documents."""
    return repeated_words.removal_report(_table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes to remove as part of 100-byte strings that occur earlier."""
    return repeated_bytes.removal_report(_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is good, learned from the labelled ones."""
    return classifier.predict_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
