"""From raw documents to token ids, one written table after the other.

Each stage takes (spark, docs, folder) and works on all that the stage before it
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from schoolyard.llm import bpe, language, mixing, sanitise, simhash
from schoolyard.llm.jobs import tokenizer_file
from schoolyard.operators.ids import assign_dense_ids
from schoolyard.operators.lineage import materialise
from schoolyard.session import work_dir

#: The least mean probability at which a language counts as recognised.
LEAST_SCORE = 0.5


def _without(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose doc_id ``judge`` returns.

    It sees doc_id, text and lang. Rows that share a doc_id get numbers of their own
    for it, so each is judged by its text. Rows without an id stay, as no verdict can
    name them. As one struct, the columns of ``docs`` may have any names.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text", "lang")
    named = rows.where(F.col("doc_id").isNotNull())
    if not named.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
        named = materialise(assign_dense_ids(named, ["doc_id", "text", "lang"], id_col="number")).drop("doc_id").withColumnRenamed("number", "doc_id")
        rows = named.unionByName(rows.where(F.col("doc_id").isNull()))
    gone = judge(rows.select("doc_id", "text", "lang")).select(F.col("doc_id").alias("gone"))
    return rows.join(gone, F.col("doc_id") == F.col("gone"), "left_anti").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those in no recognisable language.

    Null texts have no letter; rows without an id stay. Without labelled documents
    to learn from, all with a letter stay.
    """
    def unknown(rows: DataFrame) -> DataFrame:
        network = language.train_network(rows)
        if network is None:
            return rows.where(~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
        return language.identify(rows, network).where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < LEAST_SCORE))

    return _without(docs, unknown)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group, that with the smallest id. Repeated rows are
    a group as well; rows without an id stay."""
    return _without(docs, lambda rows: simhash.near_duplicates(rows, shingle_words=3, max_bits=2).where("doc_id > component_id"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by marks. All rows stay, null texts too, and
    repeated rows are masked as one."""
    return sanitise.sanitise(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in order of training, some of them repeated and some
    left out, to give each source its share. Null sources are one source; texts
    without words are never read."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, ids) of every reading, in order of training; a null text has no ids."""
    return bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixing", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the session's
    shared folder and read again."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
