"""Review workflows as batch transformations of command tables.

Commands carry a ``seq`` giving their order; rows sharing a ``seq`` are one
command delivered more than once, so each ``seq`` is taken once. Every
function returns one outcome row per command, with a ``reason`` for rejected
ones (which use no id) and the ids of the rows to append for accepted ones.
Ids are dense and continue after the largest id of their table, in ``seq``
order. Lookups against the large tables are first narrowed to the (peer,
task) pairs or checks the batch names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from ..sources.schema import CHECK_STATES, RESULT_STATES
from .ids import assign_dense_ids, max_id


def _once(commands: DataFrame) -> DataFrame:
    return commands.dropDuplicates(["seq"])


def _known(df: DataFrame, column: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``column`` equals some ``key`` value exactly.

    The key table is first narrowed to the values the batch names, so a large
    dimension meets the batch as a semi-join and only the matches come back.
    """
    named = df.select(column).distinct()
    values = (keys.select(F.col(key).alias(column)).join(named, column, "left_semi").distinct()
                  .withColumn(flag, F.lit(True)))
    return df.join(values, column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _number_accepted(outcomes: DataFrame, start: int, id_col: str) -> DataFrame:
    """Give accepted outcomes (null reason) ``id_col`` = start + rank by seq."""
    ranked = assign_dense_ids(outcomes.where(F.col("reason").isNull()).select("seq"), ["seq"], start, id_col)
    return outcomes.join(ranked, "seq", "left")


def latest_checks(checks: DataFrame, wanted: DataFrame) -> DataFrame:
    """Highest checks.id per (checked, task) among the pairs in ``wanted``."""
    pairs = wanted.select("checked", "task").distinct()
    return (checks.select(F.col("peer").alias("checked"), "task", "id")
                  .join(pairs, ["checked", "task"], "left_semi")
                  .groupBy("checked", "task").agg(F.max("id").alias("check_id")))


# ------------------------------------------------------------------ starts ---

START_COLUMNS = ["seq", "checked", "checker", "task", "time", "check_id", "p2p_id", "date", "reason"]


def start_reviews(commands: DataFrame, peers: DataFrame, tasks: DataFrame, checks: DataFrame,
                  p2p: DataFrame, as_of: dt.date) -> DataFrame:
    """Outcomes of 'Start' commands: a new check dated ``as_of`` and a P2P
    Start row on it, or a reason (unknown_peer, unknown_checker,
    unknown_task)."""
    cmd = _once(commands.where(F.col("status") == "Start"))
    cmd = _known(cmd, "checked", peers, "nickname", "_peer_ok")
    cmd = _known(cmd, "checker", peers, "nickname", "_checker_ok")
    cmd = _known(cmd, "task", tasks, "title", "_task_ok")
    reason = (F.when(~F.col("_peer_ok"), "unknown_peer")
               .when(~F.col("_checker_ok"), "unknown_checker")
               .when(~F.col("_task_ok"), "unknown_task"))
    judged = cmd.withColumn("reason", reason)
    base_check, base_p2p = max_id(checks), max_id(p2p)
    numbered = _number_accepted(judged, 0, "_rank")
    return numbered.select(
        "seq", "checked", "checker", "task", "time",
        (F.col("_rank") + base_check).alias("check_id"),
        (F.col("_rank") + base_p2p).alias("p2p_id"),
        F.when(F.col("_rank").isNotNull(), F.lit(as_of)).alias("date"),
        "reason")


def started_checks(outcomes: DataFrame) -> DataFrame:
    """New checks rows of accepted start outcomes."""
    return outcomes.where(F.col("reason").isNull()).select(
        F.col("check_id").alias("id"), F.col("checked").alias("peer"), "task", "date")


def started_reviews(outcomes: DataFrame) -> DataFrame:
    """New P2P Start rows of accepted start outcomes."""
    return outcomes.where(F.col("reason").isNull()).select(
        F.col("p2p_id").alias("id"), "check_id", F.col("checker").alias("checking_peer"),
        F.lit("Start").alias("state"), "time")


# ---------------------------------------------------------------- finishes ---

FINISH_COLUMNS = ["seq", "checked", "checker", "task", "status", "time", "check_id", "p2p_id", "reason"]


def finish_reviews(commands: DataFrame, peers: DataFrame, checks: DataFrame, p2p: DataFrame,
                   require_open: bool = False) -> DataFrame:
    """Outcomes of 'Success' / 'Failure' commands: a P2P result row on the
    peer's highest check id of the task, or a reason (unknown_checker,
    no_check, and with ``require_open`` also not_open).

    With ``require_open`` the check must have a Start by the same reviewer
    and no result yet; in seq order the first accepted command closes it.
    """
    cmd = _once(commands.where(F.col("status").isin(*RESULT_STATES)))
    cmd = _known(cmd, "checker", peers, "nickname", "_checker_ok")
    cmd = cmd.join(latest_checks(checks, cmd), ["checked", "task"], "left")
    reason = F.when(~F.col("_checker_ok"), "unknown_checker").when(F.col("check_id").isNull(), "no_check")
    if require_open:
        targets = cmd.select("check_id").where(F.col("check_id").isNotNull()).distinct()
        reviews = p2p.join(targets, "check_id", "left_semi")
        opened = (reviews.where(F.col("state") == "Start")
                         .select("check_id", F.col("checking_peer").alias("checker")).distinct()
                         .withColumn("_opened", F.lit(True)))
        closed = (reviews.where(F.col("state").isin(*RESULT_STATES)).select("check_id").distinct()
                         .withColumn("_closed", F.lit(True)))
        cmd = (cmd.join(opened, ["check_id", "checker"], "left").join(closed, "check_id", "left")
                  .withColumn("_open", F.coalesce(F.col("_opened"), F.lit(False))
                              & ~F.coalesce(F.col("_closed"), F.lit(False))))
        candidate = F.col("_checker_ok") & F.col("check_id").isNotNull() & F.col("_open")
        firsts = (cmd.where(candidate).groupBy("check_id").agg(F.min("seq").alias("_first_seq")))
        cmd = cmd.join(firsts, "check_id", "left")
        reason = reason.when(~(F.col("_open") & (F.col("seq") == F.col("_first_seq"))), "not_open")
    judged = cmd.withColumn("reason", reason)
    numbered = _number_accepted(judged, max_id(p2p), "p2p_id")
    return numbered.select(
        "seq", "checked", "checker", "task", "status", "time",
        F.when(F.col("reason").isNull(), F.col("check_id")).alias("check_id"),
        "p2p_id", "reason")


def finished_reviews(outcomes: DataFrame) -> DataFrame:
    """New P2P result rows of accepted finish outcomes."""
    return outcomes.where(F.col("reason").isNull()).select(
        F.col("p2p_id").alias("id"), "check_id", F.col("checker").alias("checking_peer"),
        F.col("status").alias("state"), "time")


# --------------------------------------------------------------- autotests ---

AUTOTEST_COLUMNS = ["seq", "checked", "task", "status", "time", "check_id", "verter_id", "reason"]


def judge_autotests(commands: DataFrame, checks: DataFrame, p2p: DataFrame) -> DataFrame:
    """Autotest commands with the check they attach to (the peer's highest
    check id of the task that has a P2P Success) or a reason (bad_status,
    no_p2p_success). Ids are not assigned here."""
    cmd = _once(commands)
    pairs = cmd.select("checked", "task").distinct()
    candidates = (checks.select("id", F.col("peer").alias("checked"), "task")
                        .join(pairs, ["checked", "task"], "left_semi"))
    passed = (candidates.join(p2p.where(F.col("state") == "Success").select(F.col("check_id").alias("id")),
                              "id", "left_semi")
                        .groupBy("checked", "task").agg(F.max("id").alias("check_id")))
    cmd = cmd.join(passed, ["checked", "task"], "left")
    reason = (F.when(F.col("status").isNull() | ~F.col("status").isin(*CHECK_STATES), "bad_status")
               .when(F.col("check_id").isNull(), "no_p2p_success"))
    return cmd.select("seq", "checked", "task", "status", "time",
                      F.when(reason.isNull(), F.col("check_id")).alias("check_id"), reason.alias("reason"))


def number_autotests(judged: DataFrame, base_id: int) -> DataFrame:
    """Give accepted judged commands ``verter_id`` = base_id + rank by seq."""
    return _number_accepted(judged, base_id, "verter_id").select(*AUTOTEST_COLUMNS)


def add_autotests(commands: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame) -> DataFrame:
    """Outcomes of autotest commands: an autotest row on the peer's highest
    check id of the task that has a P2P Success, numbered after the largest
    autotest id, or a reason (bad_status, no_p2p_success)."""
    return number_autotests(judge_autotests(commands, checks, p2p), max_id(verter))


def added_autotests(outcomes: DataFrame) -> DataFrame:
    """New autotest rows of accepted autotest outcomes."""
    return outcomes.where(F.col("reason").isNull()).select(
        F.col("verter_id").alias("id"), "check_id", F.col("status").alias("state"), "time")


# ------------------------------------------------------------ mixed batch ---

BATCH_COLUMNS = ["seq", "checked", "checker", "task", "status", "time", "check_id", "p2p_id", "date", "reason"]


def review_batch(commands: DataFrame, peers: DataFrame, tasks: DataFrame, checks: DataFrame,
                 p2p: DataFrame, as_of: dt.date) -> DataFrame:
    """Outcomes of a mixed batch of starts and finishes taken in seq order.

    Starts are judged as in ``start_reviews`` and open new checks; a finish
    attaches to the highest check id of its (peer, task), counting checks
    opened by earlier starts of the same batch. Every accepted command adds
    one P2P row, numbered in seq order. Other statuses are 'bad_status'.
    """
    cmd = _once(commands)
    kind = (F.when(F.col("status") == "Start", "start")
             .when(F.col("status").isin(*RESULT_STATES), "finish"))
    cmd = cmd.withColumn("_kind", kind)
    cmd = _known(cmd, "checked", peers, "nickname", "_peer_ok")
    cmd = _known(cmd, "checker", peers, "nickname", "_checker_ok")
    cmd = _known(cmd, "task", tasks, "title", "_task_ok")
    start_reason = (F.when(~F.col("_peer_ok"), "unknown_peer")
                     .when(~F.col("_checker_ok"), "unknown_checker")
                     .when(~F.col("_task_ok"), "unknown_task"))
    judged = cmd.withColumn("reason", F.when(F.col("_kind").isNull(), "bad_status")
                                       .when(F.col("_kind") == "start", start_reason))
    # New check ids for accepted starts, in seq order.
    starts = assign_dense_ids(judged.where((F.col("_kind") == "start") & F.col("reason").isNull()).select("seq"),
                              ["seq"], max_id(checks), "_new_check")
    judged = judged.join(starts, "seq", "left")
    # For each finish: the latest check opened earlier in the batch for the
    # same (peer, task); new check ids grow with seq, so the last one wins.
    order = Window.partitionBy("checked", "task").orderBy("seq") \
        .rowsBetween(Window.unboundedPreceding, -1)
    judged = judged.withColumn("_opened_before", F.max("_new_check").over(order))
    judged = judged.join(latest_checks(checks, judged), ["checked", "task"], "left")
    target = F.greatest(F.col("check_id"), F.col("_opened_before"))
    finish_reason = F.when(~F.col("_checker_ok"), "unknown_checker").when(target.isNull(), "no_check")
    judged = (judged.withColumn("reason", F.when(F.col("_kind") == "finish", finish_reason)
                                           .otherwise(F.col("reason")))
                    .withColumn("_target", F.when(F.col("_kind") == "start", F.col("_new_check"))
                                            .otherwise(target)))
    numbered = _number_accepted(judged, max_id(p2p), "p2p_id")
    accepted = F.col("reason").isNull()
    return numbered.select(
        "seq", "checked", "checker", "task", "status", "time",
        F.when(accepted, F.col("_target")).alias("check_id"), "p2p_id",
        F.when(accepted & (F.col("_kind") == "start"), F.lit(as_of)).alias("date"),
        "reason")


def batch_checks(outcomes: DataFrame) -> DataFrame:
    """New checks rows of a mixed batch (its accepted starts)."""
    return outcomes.where(F.col("reason").isNull() & (F.col("status") == "Start")).select(
        F.col("check_id").alias("id"), F.col("checked").alias("peer"), "task", "date")


def batch_reviews(outcomes: DataFrame) -> DataFrame:
    """New P2P rows of a mixed batch."""
    return outcomes.where(F.col("reason").isNull()).select(
        F.col("p2p_id").alias("id"), "check_id", F.col("checker").alias("checking_peer"),
        F.col("status").alias("state"), "time")
