"""Document fingerprints that keep every shingle hash below a threshold.

The threshold is a fixed fraction of the hash range, so a sketch grows with its
text and the sketch of joined texts is the union of their sketches. That makes
the share of a short text that lies in a far longer one measurable. Half of all
hashes are kept: of the k shingles of a passage, all are lost in one of 2**k cases
only, so even a sentence is found again in a book. Two texts of few shingles are
compared exactly, as these keep all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..operators.ids import assign_dense_ids, max_id
from .text import shingle_hashes, words

#: Words in a shingle.
WIDTH = 5
#: One hash in so many is kept.
SCALE = 2
#: Hashes are smaller than this. Among texts of 20,000 words, one in ten pairs shares a
#: hash by chance, which changes their likeness by one part in 10,000.
HASHES = 1 << 31
#: Texts with up to so many different shingles keep all of them.
FEW = 64


def with_sketch(df: DataFrame, text: str, sketch: str, few: int = FEW) -> DataFrame:
    """``df`` with the sorted array of kept hashes of column ``text``.

    A text with up to ``few`` different shingles keeps the hashes of all; 0 applies
    the threshold to every text. Without any hash below it, all are kept. A text with
    fewer words than a shingle has one hash of all its words; a null text and one
    without words have an empty sketch.
    """
    tokens, hashes = F.col("sketched words"), F.col("sketched hashes")
    short = F.when(F.size(tokens) > 0, F.array(F.xxhash64(F.concat_ws(" ", tokens)))).otherwise(F.array().cast("array<long>"))
    kept = F.filter(hashes, lambda h: (h < HASHES // SCALE) | (F.size(hashes) <= few))
    return (df.withColumn("sketched words", words(F.col(text)))
              .withColumn("sketched hashes", F.when(F.size(tokens) < WIDTH, short).otherwise(shingle_hashes(tokens, WIDTH)))
              .withColumn("sketched hashes", F.array_distinct(F.transform(hashes, lambda h: h.bitwiseAND(F.lit(HASHES - 1)).cast("int"))))
              .withColumn("sketched kept", kept)
              .withColumn(sketch, F.sort_array(F.when(F.size("sketched kept") > 0, F.col("sketched kept")).otherwise(hashes)))
              .drop("sketched words", "sketched hashes", "sketched kept"))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the smaller text's shingles that the other has.

    If only one sketch is that of a short text, its hashes above the threshold
    are left out, as the other has none of these. Two empty sketches are alike.
    """
    limit = HASHES // SCALE
    low = lambda x: F.filter(x, lambda h: h < limit)
    exact = (F.size(a) == 0) | (F.size(b) == 0) | (F.element_at(a, -1) >= limit) & (F.element_at(b, -1) >= limit)
    share = lambda x, y: F.coalesce(F.size(F.array_intersect(x, y)) / F.nullif(F.least(F.size(x), F.size(y)), F.lit(0)), F.lit(0.0))
    return F.when(a == b, F.lit(1.0)).when(exact, share(a, b)).otherwise(share(low(a), low(b)))


def as_text(sketch: Column) -> Column:
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), " ")


def edit_report(docs: DataFrame) -> DataFrame:
    """How the fingerprint of each text changes when half of the text does.

    The last half of the characters is replaced by as many from the start of the
    next document in descending order of doc_id (after the last, the first).
    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, the likeness to the edited text and to the next
    document. A null text counts as empty. Documents without a doc_id have no
    place in the order and are left out; of rows that share one, the greatest
    text counts.
    """
    one = (docs.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
               .agg(F.coalesce(F.max("text"), F.lit("")).alias("text")))
    order = assign_dense_ids(docs.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
                                 .agg(F.max(F.length("text")).alias("longest")), ["doc_id"], id_col="rank")
    n = max_id(order, "rank")
    asked = order.select(F.col("rank").alias("at"), F.col("doc_id").alias("asker"),
                         F.floor(F.coalesce("longest", F.lit(0)) / 2).cast("int").alias("n_given"))
    requests = (order.join(asked, F.col("at") == F.when(F.col("rank") == n, F.lit(1)).otherwise(F.col("rank") + 1))
                     .select("doc_id", "asker", "n_given"))
    given = (with_sketch(one.join(requests, "doc_id"), "text", "next_sketch")
             .select(F.col("asker").alias("doc_id"), F.substring("text", F.lit(1), F.col("n_given")).alias("given"), "next_sketch"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (one.join(given, "doc_id").withColumn("n_chars", F.length("text"))
                 .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), F.substring("given", F.lit(1), half))))
    both = with_sketch(with_sketch(edited, "text", "sketch"), "edited", "edited_sketch")
    return both.select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                       as_text(F.col("sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
                       containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
                       containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"))
