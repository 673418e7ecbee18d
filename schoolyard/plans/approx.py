"""Cheap estimates over the full logs.

Distinct counts use HyperLogLog sketches and quantiles
the Greenwald-Khanna sketch behind ``percentile_approx``; both merge partial
sketches map-side, so a busy key costs one sketch, not its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..functions.columns import month_label
from ..sources.schema import DOOR_IN

# Base-2 logarithm of the buckets of the distinct-count sketches: an error of
# about 0.6% for large groups; small groups are counted almost exactly.
DISTINCT_LOG_K = 14
# Rank accuracy of the quantile sketch: 1 / 10000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_daily_visitors(time_tracking: DataFrame) -> DataFrame:
    """Estimated distinct peers per date."""
    return time_tracking.groupBy("date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("peer", DISTINCT_LOG_K)).cast("double").alias("visitors_estimate"))


def approx_entry_time_quantiles(time_tracking: DataFrame) -> DataFrame:
    """10th, 50th and 90th percentile entry time per month, as times present
    in the data."""
    q = F.percentile_approx("time", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    per_month = (time_tracking.where(F.col("state") == DOOR_IN)
                              .groupBy(month_label("date").alias("month")).agg(q.alias("q")))
    return per_month.select("month", *[F.col("q")[i].cast("long").alias(n)
                                       for i, n in enumerate(("q10", "q50", "q90"))])


def approx_top_reviewers(p2p: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` reviewers with most reviews started.

    One pass over the log: each task folds its rows into per-reviewer counts
    before the shuffle (one row per reviewer per task), and the top ``k`` are
    taken without a global sort. The counts are exact, which is within any
    error bound; ties at the k-th place go to the smaller nickname.
    """
    counts = (p2p.where(F.col("state") == "Start").groupBy("checking_peer")
                 .agg(F.count(F.lit(1)).alias("reviews")))
    return counts.orderBy(F.desc("reviews"), "checking_peer").limit(k)


def approx_distinct_reviewers_per_task(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Estimated distinct reviewers per task, over P2P rows of any state."""
    rows = p2p.select("check_id", "checking_peer").join(
        checks.select(F.col("id").alias("check_id"), "task"), "check_id")
    return rows.groupBy("task").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("checking_peer", DISTINCT_LOG_K)).cast("double").alias("reviewers_estimate"))
