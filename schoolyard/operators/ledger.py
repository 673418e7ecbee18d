"""The points ledger: backfill from the review log, incremental updates by
the per-review rule, and reconciliation against the log.

A ledger row (id, checking_peer, checked_peer, points_amount) records points
a reviewer earned from a reviewed peer. Review rows are first reduced to one
row per pair, so the ledger (one row per pair) is the only large side of any
join here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from ..sources import fs
from .ids import assign_dense_ids, max_id

PAIR = ["checking_peer", "checked_peer"]
LEDGER_COLUMNS = ["id", "checking_peer", "checked_peer", "points_amount"]


def review_pairs(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """P2P rows with the reviewed peer of their check; rows whose check is
    unknown drop out. Columns: id, checking_peer, checked_peer, state."""
    owners = checks.select(F.col("id").alias("check_id"), F.col("peer").alias("checked_peer"))
    return p2p.join(owners, "check_id").select("id", "checking_peer", "checked_peer", "state")


def finished_review_counts(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Per pair, the number of review rows whose state is not exactly 'Start'
    (results and malformed states), repeats counted. Columns: pair, points."""
    finished = p2p.where(F.col("state") != "Start")
    return (review_pairs(finished, checks).groupBy(*PAIR)
            .agg(F.count(F.lit(1)).alias("points")))


def signed_totals(df: DataFrame, giver: str, taker: str, amount: str) -> DataFrame:
    """Each row adds ``amount`` to ``giver`` and subtracts it from ``taker``;
    one scan emits both signed entries. Returns (peer, points_change), by
    points_change descending."""
    entries = df.select(F.explode(F.array(
        F.struct(F.col(giver).alias("peer"), F.col(amount).cast("long").alias("points")),
        F.struct(F.col(taker).alias("peer"), (-F.col(amount).cast("long")).alias("points")),
    )).alias("e")).select("e.peer", "e.points")
    return (entries.groupBy("peer").agg(F.sum("points").alias("points_change"))
                   .orderBy(F.desc("points_change"), "peer"))


def ledger_backfill(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """The ledger rebuilt from finished reviews; ids follow the pair order
    (UTF-8 byte order of checking_peer, then checked_peer)."""
    counts = finished_review_counts(p2p, checks).select(*PAIR, F.col("points").cast("int").alias("points_amount"))
    return assign_dense_ids(counts, PAIR, 0).select(*LEDGER_COLUMNS)


def batch_pair_effects(batch_pairs: DataFrame) -> DataFrame:
    """Per pair of a review batch: ``starts`` (rows exactly 'Start'),
    ``first_id`` and whether that lowest-id row is a 'Start'."""
    return batch_pairs.groupBy(*PAIR).agg(
        F.count_if(F.col("state") == "Start").alias("starts"),
        F.min("id").alias("first_id"),
        F.coalesce(F.min_by(F.col("state"), F.col("id")) == "Start", F.lit(False)).alias("opens_with_start"))


def apply_pair_effects(ledger: DataFrame, effects: DataFrame, base_id: int | None = None) -> DataFrame:
    """The per-review update rule, applied to a whole batch at once.

    A review row that is a 'Start' adds a point to every existing ledger row
    of its pair; a pair without a ledger row gets one row, worth 1 for its
    first review row plus its later starts. So existing pairs gain
    ``starts``; new pairs get ``starts + (0 if they open with a Start else
    1)``, with ids after the largest ledger id (``base_id`` when the caller
    knows it), in order of ``first_id``.
    """
    gains = effects.select(*PAIR, "starts")
    kept = (ledger.join(gains, PAIR, "left")
                  .select("id", *PAIR, (F.col("points_amount") + F.coalesce(F.col("starts"), F.lit(0)))
                          .cast("int").alias("points_amount")))
    fresh = (effects.join(ledger.select(*PAIR).distinct(), PAIR, "left_anti")
                    .select(*PAIR, "first_id",
                            (F.col("starts") + F.when(F.col("opens_with_start"), 0).otherwise(1))
                            .cast("int").alias("points_amount")))
    start = max_id(ledger) if base_id is None else base_id
    numbered = assign_dense_ids(fresh, ["first_id"], start).select(*LEDGER_COLUMNS)
    return kept.select(*LEDGER_COLUMNS).unionByName(numbered)


def ledger_update(ledger: DataFrame, p2p_batch: DataFrame, checks: DataFrame) -> DataFrame:
    """The whole ledger after a batch of newly appended review rows.

    Applying a batch in id-ordered pieces gives the same ledger.
    """
    return apply_pair_effects(ledger, batch_pair_effects(review_pairs(p2p_batch, checks)))


def ledger_reconcile(ledger: DataFrame, p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Pairs where the stored points (summed over the pair's rows) differ
    from the points rebuilt from finished reviews; a missing side is null."""
    stored = ledger.groupBy(*PAIR).agg(F.sum("points_amount").cast("long").alias("stored"))
    derived = finished_review_counts(p2p, checks).select(*PAIR, F.col("points").cast("long").alias("derived"))
    both = stored.join(derived, PAIR, "full")
    return both.where(~F.col("stored").eqNullSafe(F.col("derived"))).select(*PAIR, "stored", "derived")


def points_from_reviews(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Signed totals straight from the review log: +1 to the reviewer and -1
    to the reviewed peer per finished review row."""
    counts = finished_review_counts(p2p, checks)
    return signed_totals(counts, "checking_peer", "checked_peer", "points")


def merge_review_batch(table, batch_number: int, p2p_batch: DataFrame, checks: DataFrame) -> bool:
    """Merge one numbered batch of new review rows into a stored ledger.

    ``table`` is a snapshot table holding the ledger; each merge commits a
    new version tagged with the batch number, so a batch already applied
    (replayed, or re-sent after a restart) is skipped. Returns whether the
    batch was applied.
    """
    if str(batch_number) in table.tags():
        return False
    ledger = table.read()
    effects = batch_pair_effects(review_pairs(p2p_batch, checks))
    # Stored rows and new pairs come out of one join, so the ledger is shuffled once.
    met = ledger.withColumn("part", F.lit("stored")).join(effects, PAIR, "full").select(
        "id", *PAIR, "first_id", F.coalesce("part", F.lit("new")).alias("part"),
        (F.when(F.col("part").isNotNull(), F.col("points_amount")).when(F.col("opens_with_start"), 0).otherwise(1)
         + F.coalesce("starts", F.lit(0))).cast("int").alias("points_amount"))
    folder = f"{table.root}/data-{uuid.uuid4().hex}"
    met.write.partitionBy("part").parquet(folder)
    fresh = table.spark.read.schema(met.schema).parquet(folder).where(F.col("part") == "new").select(*PAIR, "first_id", "points_amount")
    stored = f"{folder}/part=stored"
    table.replace(assign_dense_ids(fresh, ["first_id"], max_id(ledger)), tag=str(batch_number),
                  written=[stored] if fs.exists(table.spark, stored) else [])
    return True
