"""One entry point per job: ``job(spark, folder) -> DataFrame``.

``folder`` holds the school tables as ``{name}.parquet``. Each job reads
what it needs, runs with the standard parameters below and returns its
result lazily; jobs that must persist tables (snapshots, ledgers, report
copies) write them to a fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from .operators import ledger as L
from .operators import quality as Q
from .operators import workflow as W
from .functions.columns import micros_of
from .operators import publishing as P
from .operators.ids import assign_dense_ids, max_id
from .operators.xp_gate import validate_xp as _validate_xp
from .plans import activity as A
from .plans import approx as X
from .plans import model as M
from .plans import reports as R
from .plans.retention import active_peer_model as _active_peer_model
from .plans.report_functions import register_report_functions
from .session import work_dir
from .sources.csv import read_csv, write_csv
from .sources.schema import SCHOOL_TABLES, registered_columns
from .sources.snapshots import SnapshotTable
from .sources.strict import StrictLoad
from .sources.tables import Tables

# Standard report parameters.
STAY_DATE = dt.date(2024, 1, 15)
BLOCK = "C"
BLOCK_PAIR = ("C", "SQL")
TASK_TRIPLE = ("C2_TextCat", "C3_StrLib+", "C4_MathLib")
LUCKY_N = 5
EARLY_BEFORE = dt.time(9)
EARLY_MIN = 10
EXIT_DAYS, EXIT_MIN, EXIT_AS_OF = 30, 2, dt.date(2024, 8, 31)
REVIEW_DAY = dt.date(2024, 9, 1)
# Independent write jobs submitted at once by the suite jobs.
PARALLEL_WRITES = 4
TRAIN_PERIOD = (dt.date(2022, 9, 1), dt.date(2024, 2, 29))
SCORE_PERIOD = (dt.date(2024, 3, 1), dt.date(2024, 8, 31))
ACTIVITY_FROM, ACTIVITY_AS_OF = dt.date(2022, 9, 1), dt.date(2024, 6, 1)


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


# ---------------------------------------------------------------- reports ---

def net_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger row net of the points flowing back the other way."""
    return R.net_transfers(_t(spark, folder).transferred_points)


def awarded_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Every XP award with its peer and task, sorted by peer."""
    t = _t(spark, folder)
    return R.awarded_tasks(t.xp, t.checks, t.peers)


def stayed_all_day(spark: SparkSession, folder: str, in_date: dt.date = STAY_DATE) -> DataFrame:
    """Peers on campus on a day who never left that day."""
    return R.stayed_all_day(_t(spark, folder).time_tracking, in_date)


def points_change(spark: SparkSession, folder: str) -> DataFrame:
    """Net points per peer from the stored ledger."""
    return R.points_change(_t(spark, folder).transferred_points)


def points_change_net(spark: SparkSession, folder: str) -> DataFrame:
    """Net points per peer from the netted transfer rows."""
    return R.points_change_net(_t(spark, folder).transferred_points)


def top_task_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The most checked task(s) of each day."""
    return R.top_task_per_day(_t(spark, folder).checks)


def finished_block(spark: SparkSession, folder: str, block: str = BLOCK) -> DataFrame:
    """Peers and days that passed the last task of a block in review and autotest."""
    t = _t(spark, folder)
    return R.finished_block(t.tasks, t.checks, t.p2p, t.verter, block)


def finished_block_autotest_optional(spark: SparkSession, folder: str) -> DataFrame:
    """As finished_block, counting checks that never had an autotest."""
    t = _t(spark, folder)
    return R.finished_block(t.tasks, t.checks, t.p2p, t.verter, BLOCK, autotest_optional=True)


def friend_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Reviewers recommended by each peer's friends, least voted first."""
    t = _t(spark, folder)
    return R.friend_recommendations(t.friends, t.recommendations)


def friend_top_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """Each peer's most recommended reviewer(s) among friends' picks."""
    t = _t(spark, folder)
    return R.friend_top_recommendation(t.friends, t.recommendations)


def block_participation(spark: SparkSession, folder: str, block1: str = BLOCK_PAIR[0], block2: str = BLOCK_PAIR[1]) -> DataFrame:
    """Shares of peers who started one block, another, both or neither."""
    t = _t(spark, folder)
    return R.block_participation(t.peers, t.checks, block1, block2)


def birthday_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of peers who passed or failed a review on their birthday."""
    t = _t(spark, folder)
    return R.birthday_checks(t.peers, t.checks, t.p2p)


def completed_two_not_third(spark: SparkSession, folder: str, task1: str = TASK_TRIPLE[0], task2: str = TASK_TRIPLE[1],
                            task3: str = TASK_TRIPLE[2]) -> DataFrame:
    """Peers with XP for two tasks but not for a third."""
    t = _t(spark, folder)
    return R.completed_two_not_third(t.checks, t.xp, task1, task2, task3)


def task_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Prerequisite steps from each reachable task to its root."""
    return R.task_depth(_t(spark, folder).tasks)


def task_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    """Every prerequisite of every task with its distance."""
    return R.task_ancestors(_t(spark, folder).tasks)


def lucky_days(spark: SparkSession, folder: str, n: int = LUCKY_N) -> DataFrame:
    """Days with at least n successful well-rewarded reviews."""
    t = _t(spark, folder)
    return R.lucky_days(t.checks, t.p2p, t.xp, t.tasks, n)


def lucky_streak_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days with a run of at least five consecutive successful well-rewarded reviews."""
    t = _t(spark, folder)
    return R.lucky_streak_days(t.checks, t.p2p, t.xp, t.tasks, LUCKY_N)


def top_xp_peer(spark: SparkSession, folder: str) -> DataFrame:
    """The peer with the largest XP total."""
    t = _t(spark, folder)
    return R.top_xp_peer(t.xp, t.checks)


def early_arrivals(spark: SparkSession, folder: str, before: dt.time = EARLY_BEFORE, least: int = EARLY_MIN) -> DataFrame:
    """Peers with several door records before a time of day."""
    return R.early_arrivals(_t(spark, folder).time_tracking, micros_of(before), least)


def early_arrivals_entries_only(spark: SparkSession, folder: str) -> DataFrame:
    """Peers with at least ten entries before 09:00."""
    return R.early_arrivals(_t(spark, folder).time_tracking, micros_of(EARLY_BEFORE), EARLY_MIN, entries_only=True)


def frequent_exits(spark: SparkSession, folder: str, days: int = EXIT_DAYS, least: int = EXIT_MIN, as_of: dt.date = EXIT_AS_OF) -> DataFrame:
    """Peers leaving several times on one of the last days."""
    return R.frequent_exits(_t(spark, folder).time_tracking, days, least, as_of)


def frequent_exits_total(spark: SparkSession, folder: str) -> DataFrame:
    """Peers leaving at least twice in total in the last 30 days."""
    return R.frequent_exits(_t(spark, folder).time_tracking, EXIT_DAYS, EXIT_MIN, EXIT_AS_OF, per_day=False)


def early_entry_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, the share of birth-month door records before noon."""
    t = _t(spark, folder)
    return R.early_entry_share(t.time_tracking, t.peers)


#: The calls of ``report_calls``, with values as they are written in SQL.
CALLS = {
    "stayed_all_day": "DATE '2024-05-04'",
    "finished_block": "'CPP'",
    "block_participation": "'CPP', 'DO'",
    "completed_two_not_third": "'C1_FileStats', 'C2_TextCat', 'C5_BigDecimal'",
    "lucky_days": "3",
    "early_arrivals": "'08:30:00', 5",
    "frequent_exits": "90, 2, DATE '2024-05-31'",
}


def report_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The reports that take arguments, called from SQL with other than the standard
    values; one row per result row, under the report's name."""
    register_report_functions(spark, folder)
    columns = {"peer": "string", "day": "date", "started_block_1": "bigint", "started_block_2": "bigint",
               "started_both_blocks": "bigint", "didnt_start_any_block": "bigint"}
    results = []
    for name, values in CALLS.items():
        rows = spark.sql(f"SELECT * FROM {name}({values})").withColumnRenamed("peer_nickname", "peer")
        results.append(rows.select(F.lit(name).alias("report"), *(
            (F.col(column) if column in rows.columns else F.lit(None)).cast(kind).alias(column) for column, kind in columns.items())))
    return reduce(DataFrame.unionByName, results)


# ------------------------------------------------------------- persistence ---

def _save(spark: SparkSession, root: str, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as table ``name`` below ``root`` and read it back, so the
    result (including any generated ids) is computed exactly once."""
    table = SnapshotTable(spark, f"{root}/{name}", df.schema)
    table.replace(df)
    return table.read()


def _linked(spark: SparkSession, root: str, folder: str, name: str) -> SnapshotTable:
    """A snapshot table starting from the given table, without copying it."""
    table = SnapshotTable(spark, f"{root}/{name}", SCHOOL_TABLES[name])
    table.link(f"{folder.rstrip('/')}/{name}.parquet")
    return table


# ------------------------------------------------------------- integrity ---

def pk_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by more than one row."""
    return Q.pk_violations(_t(spark, folder))


def fk_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Reference values naming no parent row."""
    return Q.fk_violations(_t(spark, folder))


def null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in required columns."""
    return Q.null_violations(_t(spark, folder))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Status values outside their allowed sets."""
    return Q.domain_violations(_t(spark, folder))


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """All key, reference, required-value and allowed-value violations."""
    return Q.integrity_report(_t(spark, folder))


def suggest_reference_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """For misspelt peers and tasks, the one meant where only case or outer
    spaces differ."""
    return Q.suggest_reference_repairs(_t(spark, folder))


def strict_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the ten tables so that every rule holds among the loaded rows, and
    returns those refused, which go to a quarantine."""
    load = StrictLoad(spark, work_dir(spark, "strict_load"))
    load.load(_t(spark, folder))
    return load.refusals()


def typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Registers the ten tables as views with their declared schemas, scans
    every view once so that a stored value not fitting its declared type
    fails the job, and returns the column registry read from the views."""
    _t(spark, folder).register_views()
    for name in SCHOOL_TABLES:
        spark.table(name).write.format("noop").mode("overwrite").save()
    return registered_columns(spark)


# ---------------------------------------------------------------- ledger ---

def ledger_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The points ledger rebuilt from finished reviews and written as a table."""
    t = _t(spark, folder)
    return _save(spark, work_dir(spark, "ledger_backfill"), "transferred_points",
                 L.ledger_backfill(t.p2p, t.checks))


def points_from_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Backfills and writes the ledger, then nets each peer's points from it."""
    ledger = ledger_backfill(spark, folder)
    return R.points_change(ledger)


def ledger_update(spark: SparkSession, folder: str) -> DataFrame:
    """All of p2p applied to the stored ledger as one batch of new reviews;
    the new ledger is committed as a new snapshot."""
    t = _t(spark, folder)
    table = _linked(spark, work_dir(spark, "ledger_update"), folder, "transferred_points")
    table.replace(L.ledger_update(table.read(), t.p2p, t.checks))
    return table.read()


def ledger_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger pairs whose stored points differ from the review log."""
    t = _t(spark, folder)
    return L.ledger_reconcile(t.transferred_points, t.p2p, t.checks)


# -------------------------------------------------------------- workflow ---

def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Review commands numbered after the largest review id, in seq order."""
    t = _t(spark, folder)
    batch = t.review_commands.dropDuplicates(["seq"])
    return assign_dense_ids(batch, ["seq"], max_id(t.p2p), "id")


def start_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Start commands turned into new checks and review starts."""
    t = _t(spark, folder)
    root = work_dir(spark, "start_reviews")
    outcomes = _save(spark, root, "outcomes",
                     W.start_reviews(t.review_commands, t.peers, t.tasks, t.checks, t.p2p, REVIEW_DAY))
    _linked(spark, root, folder, "checks").append(W.started_checks(outcomes), key="id")
    _linked(spark, root, folder, "p2p").append(W.started_reviews(outcomes), key="id")
    return outcomes


def _finish(spark: SparkSession, folder: str, require_open: bool) -> DataFrame:
    t = _t(spark, folder)
    root = work_dir(spark, "finish_reviews")
    outcomes = _save(spark, root, "outcomes",
                     W.finish_reviews(t.review_commands, t.peers, t.checks, t.p2p, require_open))
    _linked(spark, root, folder, "p2p").append(W.finished_reviews(outcomes), key="id")
    return outcomes


def finish_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Finish commands recorded on the peer's latest check of the task."""
    return _finish(spark, folder, False)


def finish_reviews_require_open(spark: SparkSession, folder: str) -> DataFrame:
    """Finish commands recorded only on reviews the same reviewer has open."""
    return _finish(spark, folder, True)


def add_autotests(spark: SparkSession, folder: str) -> DataFrame:
    """Autotest commands recorded on the latest check that passed review."""
    t = _t(spark, folder)
    root = work_dir(spark, "add_autotests")
    outcomes = _save(spark, root, "outcomes", W.add_autotests(t.autotest_commands, t.checks, t.p2p, t.verter))
    _linked(spark, root, folder, "verter").append(W.added_autotests(outcomes), key="id")
    return outcomes


def _store(spark: SparkSession, folder: str, target: str) -> P.TableStore:
    """The store in ``target``, begun with the tables of ``folder`` if it is new."""
    store = P.school_store(spark, target)
    store.start({name: f"{folder.rstrip('/')}/{name}.parquet" for name in P.PUBLISHED})
    return store


def review_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One mixed command batch published as a new version of checks, p2p and
    the ledger together; returns the command outcomes."""
    t, store = _t(spark, folder), _store(spark, folder, work_dir(spark, "review_batch"))
    outcomes = _save(spark, f"{store.root}/outcomes", "outcomes",
                     W.review_batch(t.review_commands, t.peers, t.tasks, t.checks, t.p2p, REVIEW_DAY))
    opened, reviews = W.batch_checks(outcomes), W.batch_reviews(outcomes)
    store.publish({"checks": opened, "p2p": reviews},
                  {"transferred_points": L.ledger_update(t.transferred_points, reviews, t.checks.unionByName(opened))}, based_on=store.latest())
    return outcomes


def publish_reviews(spark: SparkSession, folder: str, target: str, requests: str = "review_commands", as_of: dt.date = REVIEW_DAY) -> DataFrame:
    """Applies a table of review requests to the stored tables in the folder
    ``target``; returns the requests judged in this run, with reasons."""
    t, store = _t(spark, folder), _store(spark, folder, target)
    before = store.latest()
    P.publish_reviews(store, t[requests], t.peers, t.tasks, as_of)
    return store.added(P.REQUESTS, before)


def publish_autotests(spark: SparkSession, folder: str, target: str, requests: str = "autotest_commands") -> DataFrame:
    """Applies a table of autotest requests to the stored tables in the folder
    ``target``; returns the requests judged in this run, with reasons."""
    store = _store(spark, folder, target)
    before = store.latest()
    P.publish_autotests(store, _t(spark, folder)[requests])
    return store.added(P.REQUESTS, before)


def publish_review_runs(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Three runs on the stored tables in ``target`` (by default a new folder):
    reviews, autotests, and the reviews once more, which changes nothing. Returns the
    checks that gained rows since the store was begun."""
    target = target or work_dir(spark, "published")
    publish_reviews(spark, folder, target, "mixed_commands")
    publish_autotests(spark, folder, target)
    publish_reviews(spark, folder, target, "mixed_commands")
    return P.changed_checks(P.school_store(spark, target), since=1)


def _gate(spark: SparkSession, folder: str, require_success: bool) -> DataFrame:
    t = _t(spark, folder)
    root = work_dir(spark, "validate_xp")
    judged = _save(spark, root, "judged", _validate_xp(t.xp, t.checks, t.tasks, t.p2p, t.verter, require_success))
    awards = _save(spark, root, "awards", judged.where("accepted").select("id", "check_id", "xp_amount"))
    quarantine = _save(spark, root, "quarantine", judged.where(~F.col("accepted")))
    return (awards.select("id", "check_id", "xp_amount", F.lit(True).alias("accepted"),
                          F.lit(None).cast("string").alias("reason"))
                  .unionByName(quarantine))


def validate_xp(spark: SparkSession, folder: str) -> DataFrame:
    """XP awards judged by the gate; accepted and quarantined rows."""
    return _gate(spark, folder, False)


def validate_xp_require_success(spark: SparkSession, folder: str) -> DataFrame:
    """The strict XP gate, which also needs a review success."""
    return _gate(spark, folder, True)


def remove_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Undo the last append to p2p: a new snapshot without its highest id."""
    table = _linked(spark, work_dir(spark, "remove_latest"), folder, "p2p")
    current = table.read()
    top = current.agg(F.max("id").alias("id"))
    table.replace(current.join(F.broadcast(top), "id", "left_anti"))
    return table.read()


# -------------------------------------------------------------- activity ---

def check_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """One status row per check from its reviews, autotests and awards."""
    t = _t(spark, folder)
    return A.check_outcomes(t.checks, t.p2p, t.verter, t.xp)


def task_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per task: attempts, review passes, autotest passes and awards."""
    t = _t(spark, folder)
    return A.task_funnel(t.checks, t.p2p, t.verter, t.xp)


def open_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Checks whose review started and has no result."""
    t = _t(spark, folder)
    return A.open_reviews(t.checks, t.p2p)


def review_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Time from each review's start to its first result."""
    return A.review_durations(_t(spark, folder).p2p)


def autotest_without_success(spark: SparkSession, folder: str) -> DataFrame:
    """Autotest rows on checks that never passed review."""
    t = _t(spark, folder)
    return A.autotest_without_success(t.verter, t.p2p)


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows recorded more than once under different ids."""
    t = _t(spark, folder)
    return A.duplicate_events(t.p2p, t.verter, t.time_tracking)


def peer_xp_totals(spark: SparkSession, folder: str) -> DataFrame:
    """XP, awards and distinct tasks per peer."""
    t = _t(spark, folder)
    return A.peer_xp_totals(t.xp, t.checks)


def monthly_xp(spark: SparkSession, folder: str) -> DataFrame:
    """XP per month and task block."""
    t = _t(spark, folder)
    return A.monthly_xp(t.xp, t.checks)


def prerequisite_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Checks made before the peer earned XP for the prerequisite."""
    t = _t(spark, folder)
    return A.prerequisite_violations(t.checks, t.tasks, t.xp)


def peer_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks passed and the deepest of them, per peer."""
    t = _t(spark, folder)
    return A.peer_progress(t.checks, t.xp, t.tasks)


def next_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """The tasks that each peer can take on next."""
    t = _t(spark, folder)
    return A.next_tasks(t.peers, t.tasks, t.checks, t.xp)


def reviewer_load(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews started per reviewer and month."""
    t = _t(spark, folder)
    return A.reviewer_load(t.p2p, t.checks)


def mutual_review_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of peers who reviewed each other."""
    t = _t(spark, folder)
    return A.mutual_review_pairs(t.p2p, t.checks)


def friend_components(spark: SparkSession, folder: str) -> DataFrame:
    """Friendship circles: connected components of the friends graph."""
    return A.friend_components(_t(spark, folder).friends)


def daily_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct peers, entries and exits per day."""
    return A.daily_occupancy(_t(spark, folder).time_tracking)


def campus_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each entry paired with the exit that follows it."""
    return A.campus_visits(_t(spark, folder).time_tracking)


def peak_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's busiest moment on campus and how many visits were under way."""
    return A.peak_occupancy(_t(spark, folder).time_tracking)


def recommended_reviewer_rank(spark: SparkSession, folder: str) -> DataFrame:
    """How much the school trusts each peer as a reviewer, by recommendations."""
    return A.recommended_reviewer_rank(_t(spark, folder).recommendations)


def campus_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and time on campus per peer and month."""
    return A.campus_hours(_t(spark, folder).time_tracking)


def reviewer_leniency(spark: SparkSession, folder: str) -> DataFrame:
    """Each reviewer's pass rate against the one expected from the tasks reviewed."""
    t = _t(spark, folder)
    return A.reviewer_leniency(t.p2p, t.checks)


# ------------------------------------------------------------ estimates ---

def approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct visitors per day."""
    return X.approx_daily_visitors(_t(spark, folder).time_tracking)


def approx_entry_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile entry times per month."""
    return X.approx_entry_time_quantiles(_t(spark, folder).time_tracking)


def approx_top_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest reviewers by reviews started."""
    return X.approx_top_reviewers(_t(spark, folder).p2p)


def approx_distinct_reviewers_per_task(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reviewers per task."""
    t = _t(spark, folder)
    return X.approx_distinct_reviewers_per_task(t.p2p, t.checks)


def review_outcome_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted chance of passing review for recent checks."""
    t = _t(spark, folder)
    return M.review_outcome_model(t.checks, t.p2p, t.tasks, *TRAIN_PERIOD, *SCORE_PERIOD)


def active_peer_model(spark: SparkSession, folder: str, since: dt.date = ACTIVITY_FROM, as_of: dt.date = ACTIVITY_AS_OF) -> DataFrame:
    """The chance that each peer hands in work in the next three months."""
    return _active_peer_model(_t(spark, folder).checks, since, as_of)


# ------------------------------------------------------------- transfers ---

def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Exports time_tracking to a folder of delimited files with headers and
    returns what reading the folder back gives."""
    out = f"{work_dir(spark, 'csv_export')}/time_tracking"
    write_csv(_t(spark, folder).time_tracking, "time_tracking", out)
    return read_csv(spark, "time_tracking", out)


# ----------------------------------------------------------------- suite ---

def standard_reports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The seventeen standard reports with their standard parameters."""
    names = ["net_transfers", "awarded_tasks", "stayed_all_day", "points_change", "points_change_net",
             "top_task_per_day", "finished_block", "friend_recommendations", "block_participation",
             "birthday_checks", "completed_two_not_third", "task_depth", "lucky_days", "top_xp_peer",
             "early_arrivals", "frequent_exits", "early_entry_share"]
    return {name: globals()[name](spark, folder) for name in names}


def report_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Writes each standard report as its own table and returns
    (report, row_count) read from the written tables."""
    root = work_dir(spark, "report_suite")
    reports = standard_reports(spark, folder)
    # The reports are independent: their write jobs are submitted from
    # several driver threads and run side by side on the cluster.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        written = dict(zip(reports, pool.map(lambda item: _save(spark, root, *item), reports.items())))
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report"), "row_count")
              for name, df in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
