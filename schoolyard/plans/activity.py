"""Activity views over the review, autotest, XP and door logs: per-check
status, open and timed reviews, duplicates, funnels, loads, visits and the
prerequisite and friendship graphs.

Every log is reduced to one row per check (or per pair, day, ...) before it
meets another table; ordered per-peer scans go through the segmented
operators, so one busy badge or reviewer does not end up in a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from ..functions.columns import DAY_US, HOUR_US, MINUTE_US, block_of, month_label
from ..operators.graph import connected_components, link_scores
from ..operators.sequence import with_next_row
from ..sources.schema import DOOR_IN, DOOR_OUT, RESULT_STATES
from .reports import task_depth


def _flag(cond) -> F.Column:
    return F.coalesce(F.bool_or(cond), F.lit(False))


# ------------------------------------------------------------------ checks ---

def check_outcomes(checks: DataFrame, p2p: DataFrame, verter: DataFrame, xp: DataFrame) -> DataFrame:
    """One row per check with its review, autotest and XP flags and totals."""
    reviews = p2p.groupBy("check_id").agg(
        _flag(F.col("state") == "Start").alias("p2p_started"),
        _flag(F.col("state") == "Success").alias("p2p_success"),
        _flag(F.col("state") == "Failure").alias("p2p_failure"))
    tests = verter.groupBy("check_id").agg(
        _flag(F.col("state") == "Success").alias("autotest_success"),
        _flag(F.col("state") == "Failure").alias("autotest_failure"))
    awards = xp.groupBy("check_id").agg(F.count(F.lit(1)).alias("xp_rows"),
                                        F.sum("xp_amount").cast("long").alias("xp_total"))
    base = checks.select("id", "peer", "task", "date", F.col("id").alias("check_id"))
    joined = base.join(reviews, "check_id", "left").join(tests, "check_id", "left").join(awards, "check_id", "left")
    flags = ["p2p_started", "p2p_success", "p2p_failure", "autotest_success", "autotest_failure"]
    return joined.select("id", "peer", "task", "date",
                         *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in flags],
                         F.coalesce(F.col("xp_rows"), F.lit(0)).cast("long").alias("xp_rows"),
                         "xp_total")


def task_funnel(checks: DataFrame, p2p: DataFrame, verter: DataFrame, xp: DataFrame) -> DataFrame:
    """Per task: attempts, checks passing peer review, passing autotest,
    awarded, and distinct peers awarded."""
    status = check_outcomes(checks, p2p, verter, xp)
    awarded = F.col("xp_rows") > 0
    return status.groupBy("task").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("p2p_success")).alias("p2p_passed"),
        F.count_if(F.col("autotest_success")).alias("autotest_passed"),
        F.count_if(awarded).alias("awarded"),
        F.count_distinct(F.when(awarded, F.col("peer"))).alias("peers_awarded"))


def open_reviews(checks: DataFrame, p2p: DataFrame) -> DataFrame:
    """Checks with a P2P Start and no result, with their first Start row's
    reviewer and time."""
    starts = (p2p.where(F.col("state") == "Start").groupBy("check_id")
                 .agg(F.min_by(F.struct("checking_peer", "time"), F.col("id")).alias("s")))
    closed = p2p.where(F.col("state").isin(*RESULT_STATES)).select("check_id")
    return (checks.select("id", "peer", "task", "date", F.col("id").alias("check_id"))
                  .join(starts, "check_id").join(closed, "check_id", "left_anti")
                  .select("id", "peer", "task", "date", F.col("s.checking_peer").alias("checking_peer"),
                          F.col("s.time").alias("start_time")))


def review_durations(p2p: DataFrame) -> DataFrame:
    """Start-to-first-result time of each review, across midnight if needed."""
    starts = (p2p.where(F.col("state") == "Start").groupBy("check_id")
                 .agg(F.min_by(F.col("time"), F.col("id")).alias("start_time")))
    results = (p2p.where(F.col("state").isin(*RESULT_STATES)).groupBy("check_id")
                  .agg(F.min_by(F.struct("time", "state"), F.col("id")).alias("r")))
    both = (starts.join(results, "check_id")
                  .select("check_id", "start_time", F.col("r.time").alias("result_time"),
                          F.col("r.state").alias("result_state"))
                  .where(F.col("start_time").isNotNull() & F.col("result_time").isNotNull()))
    raw = F.col("result_time") - F.col("start_time")
    return both.withColumn("duration_us", F.when(raw < 0, raw + DAY_US).otherwise(raw))


def autotest_without_success(verter: DataFrame, p2p: DataFrame) -> DataFrame:
    """Autotest rows on checks that never had a P2P Success."""
    passed = p2p.where(F.col("state") == "Success").select("check_id")
    return verter.join(passed, "check_id", "left_anti").select("id", "check_id", "state", "time")


def duplicate_events(p2p: DataFrame, verter: DataFrame, time_tracking: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but id (nulls equal), per log."""
    frames = []
    for name, df in (("p2p", p2p), ("verter", verter), ("time_tracking", time_tracking)):
        rest = [c for c in df.columns if c != "id"]
        frames.append(df.groupBy(*rest).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                        .where(F.col("copies") >= 2)
                        .select(F.lit(name).alias("table_name"), "first_id", "copies"))
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------- xp ---

def _awards(xp: DataFrame, checks: DataFrame) -> DataFrame:
    return xp.join(checks.select(F.col("id").alias("check_id"), "peer", "task", "date"), "check_id")


def peer_xp_totals(xp: DataFrame, checks: DataFrame) -> DataFrame:
    """Per peer: XP total, awards and distinct tasks awarded."""
    return _awards(xp, checks).groupBy("peer").agg(
        F.sum("xp_amount").cast("long").alias("xp"),
        F.count(F.lit(1)).alias("awards"),
        F.count_distinct("task").alias("tasks"))


def monthly_xp(xp: DataFrame, checks: DataFrame) -> DataFrame:
    """XP and awards per (month of the check date, task block)."""
    return (_awards(xp, checks)
            .groupBy(month_label("date").alias("month"), block_of("task").alias("block"))
            .agg(F.sum("xp_amount").cast("long").alias("xp"), F.count(F.lit(1)).alias("awards")))


def prerequisite_violations(checks: DataFrame, tasks: DataFrame, xp: DataFrame) -> DataFrame:
    """Checks of a task made before the peer had any XP for its parent task
    on a check dated on or before it."""
    parents = tasks.where(F.col("parent_task").isNotNull()).select(F.col("title").alias("task"), "parent_task")
    attempts = checks.join(parents, "task").select("id", "peer", "task", "parent_task", "date")
    passed = (checks.join(xp.select(F.col("check_id").alias("id")), "id", "left_semi")
                    .groupBy("peer", F.col("task").alias("parent_task"))
                    .agg(F.min("date").alias("passed_on")))
    joined = attempts.join(passed, ["peer", "parent_task"], "left")
    return (joined.where(F.col("passed_on").isNull() | (F.col("passed_on") > F.col("date")))
                  .select("id", "peer", "task", "parent_task"))


def peer_progress(checks: DataFrame, xp: DataFrame, tasks: DataFrame) -> DataFrame:
    """Per peer with an award: distinct tasks awarded and the deepest of them
    in the prerequisite tree (null when none is reachable from a root)."""
    awarded = (checks.join(xp.select(F.col("check_id").alias("id")), "id", "left_semi")
                     .select("peer", "task").distinct())
    depth = task_depth(tasks)
    return (awarded.join(depth, "task", "left").groupBy("peer")
                   .agg(F.count(F.lit(1)).alias("tasks_passed"),
                        F.max("prev_count").cast("int").alias("max_depth")))


# ---------------------------------------------------------------- reviews ---

def reviewer_load(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Reviews started per reviewer and month of the check date."""
    starts = (p2p.where(F.col("state") == "Start").select("check_id", "checking_peer")
                 .join(checks.select(F.col("id").alias("check_id"), "date"), "check_id"))
    return starts.groupBy("checking_peer", month_label("date").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_distinct("check_id").alias("checks"))


def mutual_review_pairs(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Unordered pairs of distinct peers who reviewed each other, with the
    review count in each direction. One aggregation over the directed
    counts, keyed by the ordered pair, replaces a self-join."""
    directed = (p2p.where(F.col("state") == "Start").select("check_id", F.col("checking_peer").alias("x"))
                   .join(checks.select(F.col("id").alias("check_id"), F.col("peer").alias("y")), "check_id")
                   .where(F.col("x") != F.col("y"))
                   .groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")))
    a, b = F.least("x", "y"), F.greatest("x", "y")
    pairs = directed.groupBy(a.alias("peer_a"), b.alias("peer_b")).agg(
        F.sum(F.when(F.col("x") < F.col("y"), F.col("n")).otherwise(0)).alias("a_reviews_b"),
        F.sum(F.when(F.col("x") > F.col("y"), F.col("n")).otherwise(0)).alias("b_reviews_a"))
    return pairs.where((F.col("a_reviews_b") > 0) & (F.col("b_reviews_a") > 0)) \
                .select("peer_a", "peer_b", F.col("a_reviews_b").cast("long"), F.col("b_reviews_a").cast("long"))


def friend_components(friends: DataFrame) -> DataFrame:
    """Each peer in the friendship graph with the smallest nickname of its
    connected component."""
    labels = connected_components(friends.select(F.col("peer_1").alias("a"), F.col("peer_2").alias("b")))
    return labels.select(F.col("node").alias("peer"), "component")


# ------------------------------------------------------------------ doors ---

def daily_occupancy(time_tracking: DataFrame) -> DataFrame:
    """Per date: distinct peers seen, entries and exits."""
    return time_tracking.groupBy("date").agg(
        F.count_distinct("peer").alias("peers"),
        F.count_if(F.col("state") == DOOR_IN).alias("entries"),
        F.count_if(F.col("state") == DOOR_OUT).alias("exits"))


def campus_visits(time_tracking: DataFrame) -> DataFrame:
    """Each entry with the exit that directly follows it for the same peer
    (ordered by date, time, id), including stays past midnight.

    The ordered scan is split into (date, hour) segments per peer and the
    segments are linked by their first rows (see ``with_next_row``).
    """
    doors = time_tracking.where(F.col("state").isin(DOOR_IN, DOOR_OUT))
    nxt = with_next_row(doors, ["peer"], ["date", "time", "id"],
                        [F.col("date"), (F.col("time") / HOUR_US).cast("long")],
                        ["state", "date", "time"])
    entries = nxt.where(F.col("state") == DOOR_IN)
    has_exit = F.col("next_state") == DOOR_OUT
    exit_date = F.when(has_exit, F.col("next_date"))
    exit_time = F.when(has_exit, F.col("next_time"))
    duration = (F.datediff(exit_date, F.col("date")).cast("long") * DAY_US + exit_time - F.col("time"))
    return entries.select(F.col("id").alias("entry_id"), "peer", F.col("date").alias("entry_date"),
                          F.col("time").alias("entry_time"), exit_date.alias("exit_date"),
                          exit_time.alias("exit_time"), duration.alias("duration_us"))


def peak_occupancy(time_tracking: DataFrame) -> DataFrame:
    """Per date, the most visits under way at one moment and when that was first
    reached. Visits of a day or longer are forgotten exits and do not count.

    A visit is under way up to, but not at, its exit; one past midnight is split
    into its two dates. Entries and exits are swept in order of time, minute by
    minute: a minute's own peak needs only its events, and where it starts from is the
    sum of the minutes before, one row each.
    """
    visits = campus_visits(time_tracking).where((F.col("duration_us") > 0) & (F.col("duration_us") < DAY_US))
    step = lambda date, time, change: F.struct(F.col(date).alias("date"), time.alias("time"), F.lit(change).alias("change"))
    overnight = F.when((F.col("exit_date") > F.col("entry_date")) & (F.col("exit_time") > 0), F.array(
        step("exit_date", F.lit(0).cast("long"), 1), step("exit_date", F.col("exit_time"), -1)))
    within = F.when(F.col("exit_date") == F.col("entry_date"), F.array(step("exit_date", F.col("exit_time"), -1)))
    nothing = F.array().cast("array<struct<date:date,time:bigint,change:int>>")
    steps = visits.select(F.explode(F.concat(F.array(step("entry_date", F.col("entry_time"), 1)),
                                             F.coalesce(overnight, within, nothing))).alias("step")).select("step.*")
    moments = (steps.groupBy("date", "time").agg(F.sum("change").alias("change"))
                    .withColumn("minute", F.expr(f"time div {MINUTE_US}")))
    inside = moments.withColumn("level", F.sum("change").over(Window.partitionBy("date", "minute").orderBy("time")))
    # The greatest level and, among equals, the earliest time.
    minutes = inside.groupBy("date", "minute").agg(
        F.sum("change").alias("change"), F.max(F.struct("level", (-F.col("time")).alias("before"))).alias("top"))
    earlier = Window.partitionBy("date").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    peaks = minutes.select("date", F.struct((F.col("top.level") + F.coalesce(F.sum("change").over(earlier), F.lit(0))).alias("visits"), "top.before").alias("peak"))
    return peaks.groupBy("date").agg(F.max("peak").alias("peak")).select(
        "date", F.col("peak.visits").cast("long").alias("visits"), (-F.col("peak.before")).alias("first_time"))


def recommended_reviewer_rank(recommendations: DataFrame) -> DataFrame:
    """How much each peer is trusted as a reviewer: a recommendation weighs more if
    it comes from someone well recommended, and less if they recommend many. Scores
    sum to 1; everyone who recommends or is recommended has one."""
    links = recommendations.select(F.col("peer").alias("a"), F.col("recommended_peer").alias("b"))
    return link_scores(links).select(F.col("node").alias("peer"), "score")


def campus_hours(time_tracking: DataFrame) -> DataFrame:
    """Per peer and month of the entry date: visits, visits with an exit and
    the total time of those visits (microseconds, 0 when none closed)."""
    visits = campus_visits(time_tracking)
    return visits.groupBy("peer", month_label("entry_date").alias("month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("exit_date").alias("closed_visits"),
        F.coalesce(F.sum("duration_us"), F.lit(0)).cast("long").alias("total_us"))


def next_tasks(peers: DataFrame, tasks: DataFrame, checks: DataFrame, xp: DataFrame) -> DataFrame:
    """The tasks each peer can take on next: not earned yet, and either without a
    prerequisite or with an earned one. Any award earns a task.

    Tasks below earned ones follow from the awards. Those without a prerequisite are
    open to everyone; they are a few titles of the catalogue, added to each peer.
    """
    earned = (checks.join(xp.select(F.col("check_id").alias("id")), "id", "left_semi").select("peer", "task").distinct()
                    .join(peers.select(F.col("nickname").alias("peer")), "peer", "left_semi"))
    titles = tasks.where(F.col("title").isNotNull())
    below = (earned.join(titles.select("title", "parent_task"), F.col("task") == F.col("parent_task"))
                   .join(titles.select(F.col("title").alias("task")), "task", "left_semi").select("peer", F.col("title").alias("task")))
    roots = [row["title"] for row in titles.where(F.col("parent_task").isNull()).select("title").distinct().collect()]
    first = peers.where(F.col("nickname").isNotNull()).select(
        F.col("nickname").alias("peer"), F.explode(F.array(*map(F.lit, roots)).cast("array<string>")).alias("task"))
    return first.unionByName(below).distinct().join(earned, ["peer", "task"], "left_anti")


def reviewer_leniency(p2p: DataFrame, checks: DataFrame) -> DataFrame:
    """Per reviewer with results: results given, successes, the share of
    successes, and the share expected from the tasks reviewed (the mean,
    over the reviewer's results, of each task's overall success share).
    A pass rate well above the expected one marks a lenient reviewer."""
    # One row per reviewer and task from here on, so busy tasks weigh no more.
    results = (p2p.where(F.col("state").isin(*RESULT_STATES)).select("check_id", "checking_peer", "state")
                  .join(checks.select(F.col("id").alias("check_id"), "task"), "check_id")
                  .groupBy("checking_peer", "task")
                  .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("state") == "Success").alias("_ok")))
    per_task = results.groupBy("task").agg((F.sum("_ok") / F.sum("_n")).alias("_task_rate"))
    return (results.join(per_task, "task").groupBy("checking_peer")
                   .agg(F.sum("_n").alias("results"), F.sum("_ok").alias("successes"),
                        (F.sum("_ok") / F.sum("_n")).alias("pass_rate"),
                        (F.sum(F.col("_task_rate") * F.col("_n")) / F.sum("_n")).alias("expected_rate")))
