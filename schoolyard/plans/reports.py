"""The seventeen standard reports of the school, plus their opt-in variants.

Every report is a function of DataFrames returning a DataFrame; arguments
mirror the report parameters. Text compares exactly (case, spaces, Unicode);
strings sort by UTF-8 bytes.

Scale notes shared by all reports: facts are aggregated per key before they
meet another table (map-side partial aggregation collapses busy keys), the
planner chooses how to join the task catalogue, and ordered scans use the
segmented operators of ``operators.sequence``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.columns import (MINUTE_US, NOON_US, block_of, month_label,
                                 round_half_up_percent, truncated_percent)
from ..operators.graph import ancestor_pairs
from ..operators.ledger import signed_totals
from ..operators.sequence import longest_run
from ..sources.schema import DOOR_IN, DOOR_OUT, RESULT_STATES

# Votes of friends that one task counts.
VOTES_PER_TASK = 500_000


# ---------------------------------------------------------------- ledger ---

def net_transfers(ledger: DataFrame) -> DataFrame:
    """Per ledger row, its points minus those of each reverse row (X->Y vs Y->X).

    A row without a reverse row keeps its own amount; a mutual pair yields two
    rows of opposite sign; a self-pair meets itself and nets to 0.
    """
    back = ledger.select(F.col("checked_peer").alias("_x"), F.col("checking_peer").alias("_y"),
                         F.col("points_amount").alias("_back"))
    joined = ledger.join(back, (F.col("checking_peer") == F.col("_x")) & (F.col("checked_peer") == F.col("_y")),
                         "left")
    return joined.select(
        F.col("checking_peer").alias("peer1_nickname"),
        F.col("checked_peer").alias("peer2_nickname"),
        (F.col("points_amount") - F.coalesce(F.col("_back"), F.lit(0))).cast("int").alias("points_amount"),
    )


def points_change(ledger: DataFrame) -> DataFrame:
    """Points earned as reviewer minus points spent as reviewed peer, per peer."""
    return signed_totals(ledger, "checking_peer", "checked_peer", "points_amount")


def points_change_net(ledger: DataFrame) -> DataFrame:
    """The same balance computed from ``net_transfers`` rows that are not
    self-pairs and have a non-negative amount."""
    kept = net_transfers(ledger).where(
        (F.col("peer1_nickname") != F.col("peer2_nickname")) & (F.col("points_amount") >= 0))
    return signed_totals(kept, "peer1_nickname", "peer2_nickname", "points_amount")


# ------------------------------------------------------------------- xp ---

def awarded_tasks(xp: DataFrame, checks: DataFrame, peers: DataFrame) -> DataFrame:
    """Every XP award with its peer and task, for checks of known peers,
    sorted by peer, then task and amount, so that a busy peer's awards spread
    over several tasks. Repeat, zero and over-maximum awards are all kept."""
    awards = xp.join(checks.select(F.col("id").alias("check_id"), "peer", "task"), "check_id")
    known = awards.join(peers.select(F.col("nickname").alias("peer")), "peer", "left_semi")
    return known.select("peer", "task", F.col("xp_amount").alias("xp")).orderBy("peer", "task", "xp")


def top_xp_peer(xp: DataFrame, checks: DataFrame) -> DataFrame:
    """The peer with the largest XP total; ties go to the smallest nickname."""
    totals = (xp.join(checks.select(F.col("id").alias("check_id"), "peer"), "check_id")
                .groupBy("peer").agg(F.sum("xp_amount").alias("xp")))
    return totals.orderBy(F.desc("xp"), "peer").limit(1)


def completed_two_not_third(checks: DataFrame, xp: DataFrame, task1: str, task2: str, task3: str) -> DataFrame:
    """Peers with XP for ``task1`` and ``task2`` but never for ``task3``, sorted."""
    awarded = (checks.where(F.col("task").isin(task1, task2, task3))
                     .join(xp.select(F.col("check_id").alias("id")), "id", "left_semi"))
    flags = awarded.groupBy("peer").agg(
        F.bool_or(F.col("task") == task1).alias("t1"),
        F.bool_or(F.col("task") == task2).alias("t2"),
        F.bool_or(F.col("task") == task3).alias("t3"))
    return flags.where(F.col("t1") & F.col("t2") & ~F.col("t3")).select("peer").orderBy("peer")


def _good_awards(checks: DataFrame, xp: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per check, the number of its xp rows worth at least 80% of the task
    maximum (xp * 5 >= max_xp * 4), with the check's date."""
    maxima = tasks.select(F.col("title").alias("task"), "max_xp")
    return (xp.join(checks.select(F.col("id").alias("check_id"), "task", "date"), "check_id")
              .join(maxima, "task")
              .where(F.col("xp_amount").cast("long") * 5 >= F.col("max_xp").cast("long") * 4)
              .groupBy("check_id", "date").agg(F.count(F.lit(1)).alias("good_xp")))


def lucky_days(checks: DataFrame, p2p: DataFrame, xp: DataFrame, tasks: DataFrame, n: int) -> DataFrame:
    """Days with at least ``n`` joined (P2P Success x qualifying award) rows.

    This is a daily count: failures do not break it and repeated awards or
    results multiply it. See ``lucky_streak_days`` for real streaks.
    """
    good = _good_awards(checks, xp, tasks)
    successes = (p2p.where(F.col("state") == "Success").groupBy("check_id")
                    .agg(F.count(F.lit(1)).alias("successes")))
    per_day = (good.join(successes, "check_id").groupBy("date")
                   .agg(F.sum(F.col("good_xp") * F.col("successes")).alias("s")))
    return per_day.where(F.col("s") >= n).select(F.col("date").alias("day"))


def lucky_streak_days(checks: DataFrame, p2p: DataFrame, xp: DataFrame, tasks: DataFrame, n: int) -> DataFrame:
    """Days whose longest run of consecutive good reviews reaches ``n``.

    Events are P2P results with a time, on existing checks, ordered within
    the check's date by (time, id). An event is good when it is a Success and
    its check has a qualifying award; anything else breaks the run.
    """
    good_checks = _good_awards(checks, xp, tasks).select("check_id", F.lit(True).alias("_awarded"))
    events = (p2p.where(F.col("state").isin(*RESULT_STATES) & F.col("time").isNotNull())
                 .join(checks.select(F.col("id").alias("check_id"), "date"), "check_id")
                 .join(good_checks, "check_id", "left")
                 .withColumn("good", (F.col("state") == "Success") & F.coalesce(F.col("_awarded"), F.lit(False))))
    runs = longest_run(events, ["date"], ["time", "id"], (F.col("time") / MINUTE_US).cast("long"), "good")
    return runs.where(F.col("longest") >= n).select(F.col("date").alias("day"))


# ---------------------------------------------------------------- checks ---

def top_task_per_day(checks: DataFrame) -> DataFrame:
    """For each date, the task(s) checked most often, ties kept, by date.

    The window runs over per-(date, task) counts, so a date holds at most one
    row per distinct task title.
    """
    counts = checks.groupBy("date", "task").agg(F.count(F.lit(1)).alias("amount"))
    best = counts.withColumn("_top", F.max("amount").over(Window.partitionBy("date")))
    return best.where(F.col("amount") == F.col("_top")).select("date", "task", "amount").orderBy("date", "task")


def last_task_of_block(tasks: DataFrame, block: str) -> DataFrame:
    """One row: the greatest title (byte order) of the block, null if none."""
    return tasks.where(block_of("title") == block).agg(F.max("title").alias("task"))


def finished_block(tasks: DataFrame, checks: DataFrame, p2p: DataFrame, verter: DataFrame, block: str,
                   autotest_optional: bool = False) -> DataFrame:
    """Peer and day of checks of the block's last task that passed peer review
    and autotest: one row per (P2P Success row, autotest Success row) pair.

    With ``autotest_optional`` a check that never had an autotest also counts
    once per P2P Success row. Rows repeat as the joins would repeat them; the
    repetition is computed from per-check counts instead of a fan-out join.
    """
    # The last title is one scalar; as a literal it filters the checks scan
    # itself (pushed down to Parquet).
    title = last_task_of_block(tasks, block).first()["task"]
    target = (checks.where(F.col("task") == F.lit(title))
                    .select(F.col("id").alias("check_id"), "peer", "date"))
    ids = target.select("check_id")
    reviews = (p2p.where(F.col("state") == "Success").join(ids, "check_id", "left_semi")
                  .groupBy("check_id").agg(F.count(F.lit(1)).alias("n_p2p")))
    tests = (verter.join(ids, "check_id", "left_semi").groupBy("check_id")
                   .agg(F.count_if(F.col("state") == "Success").alias("n_ok"),
                        F.count(F.lit(1)).alias("n_any")))
    rows = target.join(reviews, "check_id").join(tests, "check_id", "left" if autotest_optional else "inner")
    per_review = F.col("n_ok")
    if autotest_optional:
        per_review = F.when(F.coalesce(F.col("n_any"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("n_ok"))
    copies = (F.col("n_p2p") * per_review).cast("int")
    return (rows.where(copies > 0)
                .select("peer", F.col("date").alias("day"), F.explode(F.array_repeat(F.lit(0), copies)))
                .select("peer", "day"))


def block_participation(peers: DataFrame, checks: DataFrame, block1: str, block2: str) -> DataFrame:
    """Rounded shares of all peers who started block 1, block 2, both, and
    neither (100 minus the rounded share who started either). One row; none
    when ``peers`` is empty."""
    started = (checks.select("peer", block_of("task").alias("block"))
                     .where(F.col("block").isin(block1, block2))
                     .groupBy("peer").agg(F.bool_or(F.col("block") == block1).alias("b1"),
                                          F.bool_or(F.col("block") == block2).alias("b2")))
    everyone = peers.select(F.col("nickname").alias("peer")).join(started, "peer", "left")
    counts = everyone.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("b1")).alias("c1"),
        F.count_if(F.col("b2")).alias("c2"),
        F.count_if(F.col("b1") & F.col("b2")).alias("c12"),
        F.count_if(F.col("b1") | F.col("b2")).alias("c_any"))
    n = F.col("n")
    return counts.where(n > 0).select(
        round_half_up_percent(F.col("c1"), n).alias("started_block_1"),
        round_half_up_percent(F.col("c2"), n).alias("started_block_2"),
        round_half_up_percent(F.col("c12"), n).alias("started_both_blocks"),
        (F.lit(100) - round_half_up_percent(F.col("c_any"), n)).cast("long").alias("didnt_start_any_block"))


def birthday_checks(peers: DataFrame, checks: DataFrame, p2p: DataFrame) -> DataFrame:
    """Truncated shares of all peers who had a P2P Success, and a P2P Failure,
    on a check dated on their birthday (month and day). One row when any
    birthday check has a P2P row, else none."""
    people = peers.select(F.col("nickname").alias("peer"), "birthday")
    on_birthday = (checks.join(people, "peer")
                         .where((F.month("date") == F.month("birthday"))
                                & (F.dayofmonth("date") == F.dayofmonth("birthday")))
                         .select(F.col("id").alias("check_id"), "peer"))
    outcomes = (p2p.select("check_id", "state").join(on_birthday, "check_id")
                   .groupBy("peer").agg(F.bool_or(F.col("state") == "Success").alias("ok"),
                                        F.bool_or(F.col("state") == "Failure").alias("bad")))
    counts = people.select("peer").join(outcomes, "peer", "left").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("ok").isNotNull() | F.col("bad").isNotNull(), 1)).alias("j"),
        F.count_if(F.col("ok")).alias("c_ok"),
        F.count_if(F.col("bad")).alias("c_bad"))
    return counts.where(F.col("j") > 0).select(
        truncated_percent(F.col("c_ok"), F.col("n")).alias("successful_checks"),
        truncated_percent(F.col("c_bad"), F.col("n")).alias("unsuccessful_checks"))


# ----------------------------------------------------------------- tasks ---

def task_parents(tasks: DataFrame) -> DataFrame:
    """(node, parent) edges whose parent names an existing title exactly."""
    titles = tasks.select(F.col("title").alias("parent")).distinct()
    return (tasks.where(F.col("parent_task").isNotNull())
                 .select(F.col("title").alias("node"), F.col("parent_task").alias("parent"))
                 .join(titles, "parent", "left_semi"))


def task_ancestors(tasks: DataFrame) -> DataFrame:
    """Every (task, ancestor, distance) of the prerequisite graph, depth
    unlimited; walks stop when they revisit a title."""
    pairs = ancestor_pairs(task_parents(tasks))
    return pairs.select(F.col("node").alias("task"), "ancestor", F.col("distance").cast("int").alias("distance"))


def task_depth(tasks: DataFrame) -> DataFrame:
    """Steps from each task reachable from a root (null parent) to that root.

    Roots get 0; tasks on a cycle or below a parent naming no title are not
    reachable and absent; several roots are all used.
    """
    roots = tasks.where(F.col("parent_task").isNull()).select(F.col("title").alias("task"))
    ancestors = task_ancestors(tasks)
    below = ancestors.join(roots.withColumnRenamed("task", "ancestor"), "ancestor", "left_semi")
    return (roots.select("task", F.lit(0).alias("prev_count"))
                 .unionByName(below.select("task", F.col("distance").alias("prev_count")))
                 .select("task", F.col("prev_count").cast("int").alias("prev_count")))


# --------------------------------------------------------------- friends ---

def _dealt_votes(friends: DataFrame, recommendations: DataFrame) -> tuple[DataFrame, int]:
    """The rows of ``friend_votes`` and the number of tasks that they need.

    Two small tables give many votes, so tasks are dealt out by the number of
    votes, and the friendships of a busy friend are cut into slices.
    """
    pairs = (friends.select(F.col("peer_1").alias("peer"), F.col("peer_2").alias("friend"))
                    .unionByName(friends.select(F.col("peer_2").alias("peer"), F.col("peer_1").alias("friend")))
                    .distinct())
    recs = (recommendations.groupBy(F.col("peer").alias("friend"), "recommended_peer")
                           .agg(F.count(F.lit(1)).alias("n")))
    size = (pairs.groupBy("friend").agg(F.count(F.lit(1)).alias("_pairs"))
                 .join(recs.groupBy("friend").agg(F.count(F.lit(1)).alias("_recs")), "friend")
                 .select("friend", (F.col("_pairs") * F.col("_recs")).alias("_size")))
    tasks = (size.agg(F.sum("_size")).first()[0] or 0) // VOTES_PER_TASK + 1
    slices = size.select("friend", F.expr(f"_size div {VOTES_PER_TASK} + 1").alias("_slices"))
    left = (pairs.join(slices, "friend").withColumn("_slice", F.pmod(F.xxhash64("peer"), "_slices"))
                 .select("friend", "_slice", "peer").repartition(tasks, "friend", "_slice"))
    right = (recs.join(slices, "friend").withColumn("_slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_slices") - 1)))
                 .select("friend", "_slice", "recommended_peer", "n").repartition(tasks, "friend", "_slice"))
    votes = (left.join(right, ["friend", "_slice"]).where(F.col("peer") != F.col("recommended_peer"))
                 .select("peer", "recommended_peer", "n").repartition(tasks, "peer", "recommended_peer")
                 .groupBy("peer", "recommended_peer").agg(F.sum("n").alias("votes")))
    return votes, tasks


def friend_votes(friends: DataFrame, recommendations: DataFrame) -> DataFrame:
    """(peer, recommended_peer, votes): each recommendation row of each friend
    of the peer is one vote; friendship is undirected and counted once."""
    return _dealt_votes(friends, recommendations)[0]


def friend_recommendations(friends: DataFrame, recommendations: DataFrame) -> DataFrame:
    """Every reviewer recommended by a peer's friends, except the peer,
    sorted by peer and then by votes ascending.

    The order is made of as many ranges as there are tasks of votes; a plain
    sort has a fixed number of ranges, which grow with the votes.
    """
    votes, tasks = _dealt_votes(friends, recommendations)
    order = ["peer", "votes", "recommended_peer"]
    return votes.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select("peer", "recommended_peer")


def friend_top_recommendation(friends: DataFrame, recommendations: DataFrame) -> DataFrame:
    """For each peer, the most recommended reviewer(s), ties kept, with votes."""
    votes, tasks = _dealt_votes(friends, recommendations)
    best = votes.groupBy("peer").agg(F.max("votes").alias("votes"))
    keys = ["peer", "votes"]
    return (votes.repartition(tasks, *keys).join(best.repartition(tasks, *keys), keys)
                 .select("peer", "recommended_peer", "votes"))


# ----------------------------------------------------------------- doors ---

def stayed_all_day(time_tracking: DataFrame, in_date: dt.date) -> DataFrame:
    """Peers with a door record on ``in_date`` whose largest state that day is
    1 (entered, never left)."""
    return (time_tracking.where(F.col("date") == F.lit(in_date))
                         .groupBy(F.col("peer").alias("peer_nickname"))
                         .agg(F.max("state").alias("_top"))
                         .where(F.col("_top") == DOOR_IN).select("peer_nickname"))


def early_arrivals(time_tracking: DataFrame, before_us: int, m: int, entries_only: bool = False) -> DataFrame:
    """Peers with at least ``m`` door records strictly before the time of day
    ``before_us`` over all dates, sorted. Exits count too unless
    ``entries_only``."""
    rows = time_tracking.where(F.col("time") < before_us)
    if entries_only:
        rows = rows.where(F.col("state") == DOOR_IN)
    return (rows.groupBy("peer").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= m).select("peer").orderBy("peer"))


def frequent_exits(time_tracking: DataFrame, n: int, m: int, as_of: dt.date, per_day: bool = True) -> DataFrame:
    """Peers who left at least ``m`` times on one day among dates with
    as_of - date < n: one row per distinct (peer, daily count). With
    ``per_day=False``, (peer, exits) totals over the period instead."""
    # as_of - date < n, written as a literal bound on date so that it reaches
    # the Parquet scan (row-group and partition pruning).
    exits = time_tracking.where((F.col("state") == DOOR_OUT)
                                & (F.col("date") > F.lit(as_of - dt.timedelta(days=n))))
    if not per_day:
        return (exits.groupBy("peer").agg(F.count(F.lit(1)).alias("exits"))
                     .where(F.col("exits") >= m))
    daily = exits.groupBy("peer", "date").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= m)
    return daily.select("peer", "c").distinct().select("peer")


def early_entry_share(time_tracking: DataFrame, peers: DataFrame) -> DataFrame:
    """Per ``yyyy-MM``, among door records of peers in their birth month, the
    rounded percentage made before 12:00:00.

    Door records are first reduced to one row per (peer, month), so the join
    with ``peers`` never sees a busy badge's individual rows.
    """
    monthly = (time_tracking.groupBy("peer", month_label("date").alias("month"),
                                     F.month("date").alias("_m"))
                            .agg(F.count(F.lit(1)).alias("total"),
                                 F.count_if(F.col("time") < NOON_US).alias("early")))
    born = peers.select(F.col("nickname").alias("peer"), F.month("birthday").alias("_m"))
    per_month = (monthly.join(born, ["peer", "_m"]).groupBy("month")
                        .agg(F.sum("total").alias("total"), F.sum("early").alias("early")))
    return per_month.select("month", round_half_up_percent(F.col("early"), F.col("total")).alias("percentage")) \
                    .orderBy("month")

