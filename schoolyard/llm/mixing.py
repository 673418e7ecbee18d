"""Mixing sources to target weights that change in the course of training.

Each source has a curve of weights over training progress from 0 to 1. Its
integral is the source's weight in the whole mix and decides how many words are
taken from it. A source's documents, in an order drawn by hash, meet its
cumulative demand one after the other: the place of a document is the progress
at which the integral reaches the words before it. Sorting all documents by
place gives the order of training.

Running totals are taken in two steps, over about sqrt(n) buckets of sqrt(n)
documents each, so the largest source is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ..operators.lineage import materialise
from .text import word_count

#: Weights over progress: (progress, weight) from 0 to 1, linear in between.
Curve = Sequence[tuple[float, float]]
#: The sources in order of their names follow these curves in turn. They weigh
#: 5, 2 and 1 in all; the first fades out, the last comes in.
CURVES: tuple[Curve, ...] = (((0.0, 6.0), (1.0, 4.0)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.5), (1.0, 1.5)))


def integral(curve: Curve) -> float:
    """The area under a curve."""
    return sum((b - a) * (u + v) / 2 for (a, u), (b, v) in zip(curve, curve[1:]))


def _progress(curve: Curve, share: Column) -> Column:
    """The progress at which ``share`` of the curve's integral is reached."""
    found, done, whole = F.lit(1.0), 0.0, integral(curve)
    steps = []
    for (a, u), (b, v) in zip(curve, curve[1:]):
        area = (b - a) * (u + v) / 2
        if area > 0:
            rest = F.greatest(share * whole - done, F.lit(0.0))
            steps.append(((done + area) / whole, a + 2 * rest / (u + F.sqrt(F.greatest(u * u + 2 * rest * ((v - u) / (b - a)), F.lit(0.0))))))
        done += area
    for end, place in reversed(steps):
        found = F.when(share <= end, F.when(share <= 0, F.lit(float(curve[0][0]))).otherwise(place)).otherwise(found)
    return F.least(found, F.lit(1.0))


def source_targets(sizes: DataFrame, curves: Sequence[Curve], share: float, most: float) -> DataFrame:
    """For each source: curve (its number), source_size and target.

    ``share`` times all words are dealt out by weight. A target stops at
    ``most`` times its source's size; what is left over goes to the others by
    weight until none is above. One row per source; windows run over these.
    """
    weight = F.element_at(F.array(*(F.lit(integral(curve)) for curve in curves)), F.col("curve") + 1)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    # With the sources in order of how soon they are full, the level at which
    # the rest is shared is the highest that any of them would set.
    level = (share * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) \
        / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
                 .withColumn("curve", (F.row_number().over(by_name) - 1) % len(curves))
                 .withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
                 .withColumn("level", level)
                 .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(all_rows)))
                 .select("source", "source_size", "n_docs", "curve", "target"))


def mixing_plan(docs: DataFrame, curves: Sequence[Curve] = CURVES, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words of each document the mix takes, and when.

    Columns: doc_id, size (words), source_size, target (words to take from the
    source), taken (words taken, repeats counted) and places (the progress at
    which each reading starts). Sources follow ``curves`` in turn, in order of
    their names with null last. Whole passes over a source come first; the last
    pass ends in the middle of a document where the target is met. Documents
    without words have size, taken and places of nothing. One row per row of
    ``docs``; the same documents always give the same plan.
    """
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 11) / F.lit(float(1 << 53))
    sizes = materialise(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                                    word_count(F.col("text")).alias("size")))
    targets = materialise(source_targets(sizes, curves, share, most))
    dealt = (sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
                  .select("doc_id", "d.source", "size", "source_size", "curve", "target", draw.alias("draw"),
                          F.floor(draw * F.ceil(F.sqrt("n_docs"))).alias("bucket")))
    buckets = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    offsets = buckets.select(F.col("source").alias("of"), F.col("bucket").alias("at"), F.coalesce(F.sum("words").over(
        Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"))
    earlier = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.col("inside")
    passes = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    rest = F.round(F.col("target") - passes * F.col("source_size"))
    taken = F.when(F.col("size") == 0, F.lit(0)).otherwise(
        passes * F.col("size") + F.greatest(F.least(rest - start, F.col("size")), F.lit(0))).cast("long")

    def place(reading: Column) -> Column:
        asked = F.try_divide(reading * F.col("source_size") + F.col("start"), F.col("target"))
        found = _progress(curves[-1], asked)
        for k, curve in enumerate(curves[:-1]):
            found = F.when(F.col("curve") == k, _progress(curve, asked)).otherwise(found)
        return found

    readings = F.when(F.col("taken") > 0, F.transform(F.sequence(F.lit(0), F.ceil(F.try_divide("taken", "size")).cast("int") - 1), place)) \
                .otherwise(F.array().cast("array<double>"))
    return (dealt.withColumn("inside", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
                 .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at")))
                 .withColumn("start", start).withColumn("taken", taken)
                 .select("doc_id", "size", "source_size", "target", "taken", readings.alias("places")))


def mix(docs: DataFrame, curves: Sequence[Curve] = CURVES, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The documents in order of training, each as often as the plan reads it.

    Documents stay whole: a last reading that the target cuts short counts if it
    has at least half of the words. Rows that share a doc_id are read as often
    as the one that the plan reads most.
    """
    plan = (mixing_plan(docs, curves, share, most)
            .withColumn("places", F.slice("places", F.lit(1), F.coalesce(F.round(F.try_divide("taken", "size")).cast("int"), F.lit(0))))
            .where(F.size("places") > 0)
            .groupBy(F.col("doc_id").alias("planned")).agg(F.max("places").alias("places")))
    # As one struct, the columns of ``docs`` may have any names.
    return (docs.select(F.struct("*").alias("row")).join(plan, F.col("row.doc_id").cast("long").eqNullSafe(F.col("planned")))
                .select("row", F.explode("places").alias("place"))
                .repartitionByRange("place").sortWithinPartitions("place").select("row.*"))
