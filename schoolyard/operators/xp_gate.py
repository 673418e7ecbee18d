"""The XP gate: which awards may be kept.

Per check: R = P2P rows whose state is exactly 'Success' or 'Failure',
F = autotest rows whose state is exactly 'Failure'. The first reason that
applies: 'ambiguous' (two or more rows in R, or in F), 'over_max' (more than
the task maximum), 'p2p_failure' (R's one row is a Failure),
'autotest_failure' (F has a row); with ``require_success`` also
'no_p2p_success'. A check with no result, a task missing from the catalogue,
a non-positive amount and a repeat award all pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..sources.schema import RESULT_STATES

GATE_COLUMNS = ["id", "check_id", "xp_amount", "accepted", "reason"]


def check_evidence(checks: DataFrame, tasks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """Per check id: max_xp of its task, result counts and autotest failures.

    All inputs are reduced to one row per check before the joins, which are
    all on check_id and so share one partitioning.
    """
    maxima = tasks.select(F.col("title").alias("task"), "max_xp")
    limits = checks.select(F.col("id").alias("check_id"), "task").join(maxima, "task", "left") \
                   .select("check_id", "max_xp")
    results = p2p.groupBy("check_id").agg(
        F.count_if(F.col("state").isin(*RESULT_STATES)).alias("results"),
        F.count_if(F.col("state") == "Failure").alias("p2p_failures"),
        F.count_if(F.col("state") == "Success").alias("p2p_successes"))
    failures = verter.where(F.col("state") == "Failure").groupBy("check_id") \
                     .agg(F.count(F.lit(1)).alias("autotest_failures"))
    return (limits.join(results, "check_id", "full").join(failures, "check_id", "full")
                  .select("check_id", "max_xp",
                          *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                            for c in ("results", "p2p_failures", "p2p_successes", "autotest_failures")]))


def judge_awards(xp: DataFrame, evidence: DataFrame, require_success: bool = False) -> DataFrame:
    """One row per award: id, check_id, xp_amount, accepted, reason."""
    j = xp.join(evidence, "check_id", "left")
    n_results = F.coalesce(F.col("results"), F.lit(0))
    n_fail = F.coalesce(F.col("autotest_failures"), F.lit(0))
    reason = (F.when((n_results >= 2) | (n_fail >= 2), "ambiguous")
               .when(F.col("xp_amount") > F.col("max_xp"), "over_max")
               .when((n_results == 1) & (F.col("p2p_failures") == 1), "p2p_failure")
               .when(n_fail == 1, "autotest_failure"))
    if require_success:
        reason = reason.when(F.coalesce(F.col("p2p_successes"), F.lit(0)) == 0, "no_p2p_success")
    return j.select("id", "check_id", "xp_amount", reason.isNull().alias("accepted"), reason.alias("reason"))


def validate_xp(xp: DataFrame, checks: DataFrame, tasks: DataFrame, p2p: DataFrame, verter: DataFrame,
                require_success: bool = False) -> DataFrame:
    return judge_awards(xp, check_evidence(checks, tasks, p2p, verter), require_success)
