"""Small hand-built tables for the edge cases of each job. Nicknames and
titles below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F, types as T

from schoolyard.operators import ledger as L
from schoolyard.operators import workflow as W
from schoolyard.operators.ids import assign_dense_ids
from schoolyard.operators.sequence import longest_run
from schoolyard.operators.xp_gate import validate_xp
from schoolyard.plans import activity as A
from schoolyard.plans import reports as R
from schoolyard.session import work_dir
from schoolyard.sources.csv import append_csv, read_csv, write_csv
from schoolyard.sources.schema import ALL_TABLES, SCHOOL_TABLES
from schoolyard.sources.snapshots import SnapshotTable
from schoolyard.sources.tables import read_table

D = dt.date
H = 3_600_000_000


def test_missing_column_is_refused(spark):
    root = work_dir(spark, "renamed")
    make(spark, "peers", [("a", None)]).withColumnRenamed("birthday", "born").write.parquet(f"{root}/peers.parquet")
    with pytest.raises(ValueError, match="birthday"):
        read_table(spark, root, "peers")


def make(spark, table, rows):
    """Rows in the table's declared columns; nulls are allowed so that faulty
    rows can be built."""
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in ALL_TABLES[table].fields])
    return spark.createDataFrame(rows, schema)


def rows(df, *cols):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


# ----------------------------------------------------------------- ledger ---

def test_net_transfers_mutual_equal_self_and_duplicate_pairs(spark):
    ledger = make(spark, "transferred_points", [
        (1, "a", "b", 5), (2, "b", "a", 3),      # mutual pair
        (3, "c", "d", 2), (4, "d", "c", 2),      # equal mutual pair
        (5, "e", "e", 4),                        # self-pair
        (6, "f", "g", 1), (7, "f", "g", 2),      # pair stored twice, no reverse
    ])
    got = rows(R.net_transfers(ledger))
    assert got == sorted([("a", "b", 2), ("b", "a", -2), ("c", "d", 0), ("d", "c", 0),
                          ("e", "e", 0), ("f", "g", 1), ("f", "g", 2)])
    change = dict(rows(R.points_change(ledger)))
    assert change["e"] == 0 and sum(change.values()) == 0
    net = dict(rows(R.points_change_net(ledger)))
    assert "e" not in net and net["a"] == 2 and net["b"] == -2


def test_points_change_counts_both_sides(spark):
    ledger = make(spark, "transferred_points", [(1, "a", "b", 5), (2, "b", "a", 3), (3, "a", "b", 5), (4, "c", "c", 9)])
    assert rows(R.points_change(ledger)) == [("a", 7), ("b", -7), ("c", 0)]
    # Netted rows: a to b gives 2 twice; b to a gives -2 twice, which is left out.
    assert rows(R.points_change_net(ledger)) == [("a", 4), ("b", -4)]


def test_top_task_per_day_keeps_ties(spark):
    checks = make(spark, "checks", [(1, "a", "T1", D(2023, 1, 1)), (2, "b", "T1", D(2023, 1, 1)), (3, "a", "T2", D(2023, 1, 1)),
                                    (4, "a", "T2", D(2023, 1, 2)), (5, "a", "T1", D(2023, 1, 2))])
    found = R.top_task_per_day(checks)
    assert sorted((row["task"], str(row[[c for c in found.columns if c != "task"][0]])) for row in found.collect()) == [
        ("T1", "2023-01-01"), ("T1", "2023-01-02"), ("T2", "2023-01-02")]


def test_friend_recommendations_from_either_side_once(spark):
    friends = make(spark, "friends", [(1, "a", "b"), (2, "b", "a"), (3, "a", "c"), (4, "d", "d")])
    advice = make(spark, "recommendations", [(1, "b", "r"), (2, "b", "a"), (3, "c", "r"), (4, "c", "s"), (5, "a", "s"), (6, "d", "t")])
    found = [tuple(row) for row in R.friend_recommendations(friends, advice).collect()]
    assert found == [("a", "s"), ("a", "r"), ("b", "s"), ("c", "s"), ("d", "t")]


def test_completed_two_not_third_ignores_checks_without_xp(spark):
    day = D(2023, 1, 1)
    checks = make(spark, "checks", [(1, "a", "T1", day), (2, "a", "T2", day), (3, "a", "T3", day), (4, "b", "T1", day), (5, "b", "T2", day),
                                    (6, "b", "T3", day), (7, "c", "T1", day), (8, "c", "T1", day)])
    xp = make(spark, "xp", [(i, i, 10) for i in (1, 2, 4, 5, 6, 7, 8)] + [(9, 1, 5)])
    assert rows(R.completed_two_not_third(checks, xp, "T1", "T2", "T3")) == [("a",)]


def test_frequent_exits_counts_single_days(spark):
    doors = make(spark, "time_tracking", [
        (1, "a", D(2023, 1, 9), H, 2), (2, "a", D(2023, 1, 9), 2 * H, 2), (3, "a", D(2023, 1, 10), H, 2), (4, "a", D(2023, 1, 10), H, 2),
        (5, "b", D(2023, 1, 9), H, 2), (6, "b", D(2023, 1, 10), H, 2), (7, "b", D(2023, 1, 10), H, 1),
        (8, "c", D(2023, 1, 5), H, 2), (9, "c", D(2023, 1, 5), H, 2)])
    # Two days with the same count give one row; c's day is too long ago.
    assert rows(R.frequent_exits(doors, 5, 2, D(2023, 1, 10))) == [("a",)]


def test_ledger_update_new_pair_rules_and_id_order(spark):
    checks = make(spark, "checks", [(1, "x", "T1", D(2023, 1, 1)), (2, "y", "T1", D(2023, 1, 1))])
    ledger = make(spark, "transferred_points", [(10, "r1", "x", 3), (11, "r1", "x", 1)])
    p2p = make(spark, "p2p", [
        (5, 2, "r2", "Success", 1), (6, 2, "r2", "Start", 2),    # new pair opening with a result: 1 + 1
        (7, 1, "r1", "Start", 3), (8, 1, "r1", "Start", 4),      # existing pair stored twice: each +2
        (9, 1, "r3", "Start", 5), (12, 1, "r3", "Done", 6),      # new pair opening with a start: 1
        (13, 99, "r4", "Start", 7),                              # unknown check: ignored
    ])
    got = rows(L.ledger_update(ledger, p2p, checks))
    assert got == [(10, "r1", "x", 5), (11, "r1", "x", 3), (12, "r2", "y", 2), (13, "r3", "x", 1)]


def test_backfill_counts_malformed_states_and_self_reviews(spark):
    checks = make(spark, "checks", [(1, "x", "T1", D(2023, 1, 1))])
    p2p = make(spark, "p2p", [(1, 1, "x", "Start", 1), (2, 1, "x", "Success", 2),
                              (3, 1, "b", "Start ", 3), (4, 1, "b", "Failure", 4)])
    assert rows(L.ledger_backfill(p2p, checks)) == [(1, "b", "x", 2), (2, "x", "x", 1)]


# ---------------------------------------------------------------- reports ---

def test_top_task_ties_and_top_xp_tie_break(spark):
    checks = make(spark, "checks", [(1, "p", "A1", D(2023, 1, 1)), (2, "q", "B1", D(2023, 1, 1)),
                                    (3, "p", "A1", D(2023, 1, 2))])
    assert rows(R.top_task_per_day(checks)) == [(D(2023, 1, 1), "A1", 1), (D(2023, 1, 1), "B1", 1),
                                               (D(2023, 1, 2), "A1", 1)]
    xp = make(spark, "xp", [(1, 1, 100), (2, 2, 100)])
    assert rows(R.top_xp_peer(xp, checks)) == [("p", 100)]


def test_block_and_last_task_rules(spark):
    tasks = make(spark, "tasks", [("C9_T", None, 100), ("C10_S", "C9_T", 100), ("CPP1_M", None, 100),
                                  ("Intro", None, 10), ("1x", None, 10)])
    last = R.last_task_of_block(tasks, "C").first()["task"]
    assert last == "C9_T"
    blocks = dict(rows(tasks.select("title", R.block_of("title"))))
    assert blocks == {"C9_T": "C", "C10_S": "C", "CPP1_M": "CPP", "Intro": None, "1x": None}


def test_finished_block_without_autotest(spark):
    tasks = make(spark, "tasks", [("C1_A", None, 100), ("C2_B", "C1_A", 100)])
    checks = make(spark, "checks", [(1, "p", "C2_B", D(2023, 1, 1)), (2, "q", "C2_B", D(2023, 1, 2))])
    p2p = make(spark, "p2p", [(1, 1, "r", "Success", 1), (2, 2, "r", "Success", 1), (3, 2, "s", "Success", 2)])
    verter = make(spark, "verter", [(1, 1, "Success", 5), (2, 1, "Success", 6)])
    assert rows(R.finished_block(tasks, checks, p2p, verter, "C")) == [("p", D(2023, 1, 1))] * 2
    optional = rows(R.finished_block(tasks, checks, p2p, verter, "C", autotest_optional=True))
    assert optional == [("p", D(2023, 1, 1))] * 2 + [("q", D(2023, 1, 2))] * 2


def test_block_participation_rounds_halves_up(spark):
    peers = make(spark, "peers", [(f"p{i}", D(2000, 1, 1)) for i in range(8)])
    checks = make(spark, "checks", [(1, "p0", "C1_x", D(2023, 1, 1)), (2, "p1", "SQL1_y", D(2023, 1, 1)),
                                    (3, "zz", "C1_x", D(2023, 1, 1))])
    got = R.block_participation(peers, checks, "C", "SQL").first()
    # 1/8 = 12.5% rounds to 13; either = 2/8 = 25%.
    assert tuple(got) == (13, 13, 0, 75)
    empty = make(spark, "peers", [])
    assert R.block_participation(empty, checks, "C", "SQL").count() == 0


def test_birthday_checks_leap_day_and_truncation(spark):
    peers = make(spark, "peers", [("a", D(2000, 2, 29)), ("b", D(2001, 3, 1)), ("c", None)])
    checks = make(spark, "checks", [(1, "a", "T", D(2024, 2, 29)), (2, "b", "T", D(2023, 3, 1)),
                                    (3, "a", "T", D(2023, 3, 1))])
    p2p = make(spark, "p2p", [(1, 1, "r", "Success", 1), (2, 2, "r", "Failure", 1), (3, 2, "r", "Start", 0)])
    assert tuple(R.birthday_checks(peers, checks, p2p).first()) == (33, 33)
    assert R.birthday_checks(peers, checks, make(spark, "p2p", [])).count() == 0


def test_task_depth_forest_cycle_and_deep_chain(spark):
    chain = [("L0", None, 1)] + [(f"L{i}", f"L{i - 1}", 1) for i in range(1, 130)]
    other = [("R", None, 1), ("R1", "R", 1), ("X", "Y", 1), ("Y", "X", 1), ("Z", " R", 1)]
    tasks = make(spark, "tasks", chain + other)
    depth = dict(rows(R.task_depth(tasks)))
    assert depth["L129"] == 129 and depth["R1"] == 1 and depth["R"] == 0
    assert not {"X", "Y", "Z"} & set(depth)
    anc = {(t, a): d for t, a, d in rows(R.task_ancestors(tasks))}
    assert anc[("X", "X")] == 2 and anc[("X", "Y")] == 1 and anc[("L129", "L0")] == 129
    assert not any(t == "Z" for t, _ in anc)
    no_root = make(spark, "tasks", [("X", "Y", 1), ("Y", "X", 1)])
    assert R.task_depth(no_root).count() == 0


def test_lucky_days_count_and_real_streaks(spark):
    tasks = make(spark, "tasks", [("T", None, 100)])
    checks = make(spark, "checks", [(i, "p", "T", D(2023, 1, 1)) for i in range(1, 7)])
    xp = make(spark, "xp", [(1, 1, 80), (2, 2, 80), (3, 3, 79), (4, 4, 100), (5, 5, 100), (6, 5, 100)])
    # Results in time order: S S F(check 6) S S; check 3's award is below 80%.
    p2p = make(spark, "p2p", [(1, 1, "r", "Success", 10 * H), (2, 2, "r", "Success", 10 * H + 1),
                              (3, 6, "r", "Failure", 11 * H), (4, 4, "r", "Success", 12 * H),
                              (5, 5, "r", "Success", 13 * H)])
    # Daily count: checks 1, 2, 4 once, check 5 twice (repeat award) = 5.
    assert rows(R.lucky_days(checks, p2p, xp, tasks, 5)) == [(D(2023, 1, 1),)]
    assert R.lucky_days(checks, p2p, xp, tasks, 6).count() == 0
    assert R.lucky_streak_days(checks, p2p, xp, tasks, 2).count() == 1
    assert R.lucky_streak_days(checks, p2p, xp, tasks, 3).count() == 0


def test_longest_run_across_segments(spark):
    flags = [True, True, False, True, True, True, False, True, True, True, True]
    df = spark.createDataFrame([("d", i, i, f) for i, f in enumerate(flags)], "g string, t long, id long, ok boolean")
    for width in (1, 2, 3, 100):
        got = longest_run(df, ["g"], ["t", "id"], (F.col("t") / width).cast("long"), "ok").first()["longest"]
        assert got == 4, width


def test_row_number_in_key_matches_a_global_numbering(spark):
    from schoolyard.operators.sequence import row_number_in_key

    rows_in = [("a", "t", D(2023, 1, d % 5 + 1), i) for i, d in enumerate(range(40))] + [("b", "t", D(2023, 1, 1), 99)]
    df = spark.createDataFrame(rows_in, "peer string, task string, date date, id long")
    got = {r["id"]: r["n"] for r in row_number_in_key(df, ["peer", "task"], "date", ["id"], "n").collect()}
    expected = {}
    for key in {(p, t) for p, t, _, _ in rows_in}:
        ordered = sorted((d, i) for p, t, d, i in rows_in if (p, t) == key)
        expected.update({i: n for n, (_, i) in enumerate(ordered, start=1)})
    assert got == expected


def test_door_reports_boundaries(spark):
    tt = make(spark, "time_tracking", [
        (1, "a", D(2024, 1, 15), 8 * H, 1), (2, "a", D(2024, 1, 16), 1 * H, 2),   # overnight: stays
        (3, "b", D(2024, 1, 15), 9 * H, 1), (4, "b", D(2024, 1, 15), 10 * H, 2),
        (5, "c", D(2024, 1, 15), 9 * H, 1), (6, "c", D(2024, 1, 15), 10 * H, 0),
        (7, "d", D(2024, 8, 2), 10 * H, 2), (8, "d", D(2024, 8, 2), 11 * H, 2),   # exactly 29 days old
        (9, "d", D(2024, 8, 1), 10 * H, 2), (10, "d", D(2024, 8, 1), 11 * H, 2),  # 30 days: out
        (11, "e", D(2025, 1, 1), 10 * H, 2), (12, "e", D(2025, 1, 1), 12 * H, 2),  # future date passes
        (13, "e", D(2025, 1, 2), 10 * H, 2), (14, "e", D(2025, 1, 2), 11 * H, 2), (15, "e", D(2025, 1, 2), 12 * H, 2),
    ])
    assert rows(R.stayed_all_day(tt, D(2024, 1, 15))) == [("a",), ("c",)]
    assert rows(R.early_arrivals(tt, 9 * H, 1)) == [("a",)]
    assert rows(R.frequent_exits(tt, 30, 2, D(2024, 8, 31))) == [("d",), ("e",), ("e",)]
    assert rows(R.frequent_exits(tt, 30, 2, D(2024, 8, 31), per_day=False)) == [("d", 2), ("e", 5)]


def test_early_entry_share_noon_and_rounding(spark):
    peers = make(spark, "peers", [("a", D(2000, 3, 5)), ("b", None)])
    tt = make(spark, "time_tracking", [(1, "a", D(2023, 3, 1), 11 * H, 1), (2, "a", D(2023, 3, 1), 12 * H, 2),
                                       (3, "a", D(2023, 3, 2), 11 * H, 1), (4, "b", D(2023, 3, 2), 1, 1),
                                       (5, "a", D(2023, 4, 1), 1, 1)])
    assert rows(R.early_entry_share(tt, peers)) == [("2023-03", 67)]


def test_campus_visits_overnight_and_hour_boundaries(spark):
    tt = make(spark, "time_tracking", [
        (1, "a", D(2024, 1, 1), 23 * H, 1), (2, "a", D(2024, 1, 2), 1 * H, 2),        # past midnight
        (3, "a", D(2024, 1, 2), 9 * H + 59, 1), (4, "a", D(2024, 1, 2), 10 * H + 1, 2),  # across an hour
        (5, "a", D(2024, 1, 3), 9 * H, 1), (6, "a", D(2024, 1, 3), 9 * H, 1),          # entry, then entry
        (7, "a", D(2024, 1, 5), 8 * H, 2), (8, "a", D(2024, 1, 5), 9 * H, 3),          # exit alone, bad state
    ])
    got = {r["entry_id"]: (r["exit_time"], r["duration_us"]) for r in A.campus_visits(tt).collect()}
    assert got == {1: (1 * H, 2 * H), 3: (10 * H + 1, H - 58), 5: (None, None), 6: (8 * H, 2 * 86_400_000_000 - H)}


def test_votes_of_a_busy_friend_are_counted_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(R, "VOTES_PER_TASK", 50)
    friends = spark.range(30).selectExpr("id", "concat('p', id) peer_1", "'busy' peer_2")
    recs = spark.range(40).selectExpr("id", "'busy' peer", "concat('p', id % 20) recommended_peer")
    votes = R.friend_votes(friends, recs)
    assert rows(votes) == sorted((f"p{i}", f"p{j}", 2) for i in range(30) for j in range(20) if i != j)
    assert votes.select(F.spark_partition_id()).distinct().count() > 5


def test_sorted_recommendations_spread_with_the_votes(spark, monkeypatch):
    monkeypatch.setattr(R, "VOTES_PER_TASK", 50)
    friends = spark.range(30).selectExpr("id", "concat('p', id) peer_1", "'busy' peer_2")
    recs = spark.range(40).selectExpr("id", "'busy' peer", "concat('p', id % (id % 20 + 1)) recommended_peer")
    found = R.friend_recommendations(friends, recs)
    votes = {(peer, pick): n for peer, pick, n in rows(R.friend_votes(friends, recs))}
    assert [tuple(row) for row in found.collect()] == sorted(votes, key=lambda pair: (pair[0], votes[pair], pair[1]))
    assert found.select(F.spark_partition_id()).distinct().count() > 5


def test_top_recommendations_spread_with_the_votes(spark, monkeypatch):
    monkeypatch.setattr(R, "VOTES_PER_TASK", 50)
    friends = spark.range(30).selectExpr("id", "concat('p', id) peer_1", "'busy' peer_2")
    recs = spark.range(40).selectExpr("id", "'busy' peer", "concat('p', id % 20) recommended_peer")
    found = R.friend_top_recommendation(friends, recs)
    assert rows(found) == sorted((f"p{i}", f"p{j}", 2) for i in range(30) for j in range(20) if i != j)
    assert found.select(F.spark_partition_id()).distinct().count() > 5


def test_friend_recommendations_undirected_and_self(spark):
    friends = make(spark, "friends", [(1, "a", "b"), (2, "b", "a"), (3, "a", "c"), (4, "d", "d")])
    recs = make(spark, "recommendations", [(1, "b", "z"), (2, "c", "z"), (3, "c", "a"), (4, "b", "y"),
                                           (5, "d", "w")])
    got = rows(R.friend_votes(friends, recs))
    assert ("a", "z", 2) in got and ("a", "y", 1) in got and ("d", "w", 1) in got
    assert not any(p == r for p, r, _ in got)
    assert rows(R.friend_top_recommendation(friends, recs).where("peer = 'a'")) == [("a", "z", 2)]
    comps = dict(rows(A.friend_components(friends)))
    assert comps == {"a": "a", "b": "a", "c": "a", "d": "d"}


# ---------------------------------------------------------------- quality ---


def test_merging_reviews_writes_stored_and_new_pairs_from_one_join(spark):
    table = SnapshotTable(spark, f"{work_dir(spark, 'merge')}/ledger", SCHOOL_TABLES["transferred_points"])
    checks = make(spark, "checks", [(1, "ann", "T", D(2023, 1, 1)), (2, "bob", "T", D(2023, 1, 1))])
    L.merge_review_batch(table, 1, make(spark, "p2p", [(1, 1, "cid", "Start", 1), (2, 1, "cid", "Success", 2)]), checks)
    assert rows(table.read()) == [(1, "cid", "ann", 1)]
    L.merge_review_batch(table, 2, make(spark, "p2p", [(3, 1, "cid", "Start", 1), (4, 2, "cid", "Success", 2)]), checks)
    assert rows(table.read()) == [(1, "cid", "ann", 2), (2, "cid", "bob", 1)]
    assert [folder.endswith("part=stored") for folder in table.manifest()["folders"]] == [True, False]


def test_dense_ids_continue_after_gaps_and_ignore_splitting(spark):
    df = spark.range(0, 1000, 7).select((F.col("id") * 3).alias("seq")).repartition(13)
    got = [r["n"] for r in assign_dense_ids(df, ["seq"], 41, "n", num_ranges=5).orderBy("seq").collect()]
    assert got == list(range(42, 42 + len(got)))


# --------------------------------------------------------------- workflow ---

def test_review_workflow_rules(spark):
    peers = make(spark, "peers", [("p", D(2000, 1, 1)), ("r", D(2000, 1, 1)), ("s", D(2000, 1, 1))])
    tasks = make(spark, "tasks", [("T1", None, 100)])
    checks = make(spark, "checks", [(4, "p", "T1", D(2023, 1, 1)), (9, "p", "T1", D(2023, 2, 1))])
    p2p = make(spark, "p2p", [(20, 9, "r", "Start", 1)])
    cmds = make(spark, "review_commands", [
        (1, "p", "r", "T1", "Start", 5), (1, "p", "r", "T1", "Start", 5),   # replayed command
        (2, "x", "r", "T1", "Start", 5), (3, "p", "s", "T9", "Start", 5),
        (4, "p", "r", "T1", "Success", 6), (5, "p", "s", "T1", "Failure", 7),
        (6, "q", "r", "T2", "Success", 8), (7, "p", "r", "T1", "Finished", 9),
    ])
    starts = {r["seq"]: (r["check_id"], r["p2p_id"], r["reason"])
              for r in W.start_reviews(cmds, peers, tasks, checks, p2p, D(2024, 9, 1)).collect()}
    assert starts == {1: (10, 21, None), 2: (None, None, "unknown_peer"), 3: (None, None, "unknown_task")}
    fin = {r["seq"]: (r["check_id"], r["p2p_id"], r["reason"])
           for r in W.finish_reviews(cmds, peers, checks, p2p).collect()}
    assert fin == {4: (9, 21, None), 5: (9, 22, None), 6: (None, None, "no_check")}
    opened = {r["seq"]: (r["check_id"], r["p2p_id"], r["reason"])
              for r in W.finish_reviews(cmds, peers, checks, p2p, require_open=True).collect()}
    assert opened == {4: (9, 21, None), 5: (None, None, "not_open"), 6: (None, None, "no_check")}
    mixed = {r["seq"]: (r["check_id"], r["p2p_id"], r["reason"])
             for r in W.review_batch(cmds, peers, tasks, checks, p2p, D(2024, 9, 1)).collect()}
    # The finishes attach to the check opened by seq 1 in the same batch.
    assert mixed[1] == (10, 21, None) and mixed[4] == (10, 22, None) and mixed[5] == (10, 23, None)
    assert mixed[7] == (None, None, "bad_status")


def test_autotest_attaches_to_latest_passed_check(spark):
    checks = make(spark, "checks", [(1, "p", "T1", D(2023, 1, 1)), (2, "p", "T1", D(2023, 2, 1)),
                                    (3, "p", "T1", D(2023, 3, 1))])
    p2p = make(spark, "p2p", [(1, 1, "r", "Success", 1), (2, 2, "r", "Success", 1), (3, 3, "r", "Failure", 1)])
    verter = make(spark, "verter", [(5, 1, "Start", 1)])
    cmds = make(spark, "autotest_commands", [(1, "p", "T1", "Start", 1), (2, "p", "T1", "Done", 2),
                                             (3, "q", "T1", "Success", 3)])
    got = {r["seq"]: (r["check_id"], r["verter_id"], r["reason"])
           for r in W.add_autotests(cmds, checks, p2p, verter).collect()}
    assert got == {1: (2, 6, None), 2: (None, None, "bad_status"), 3: (None, None, "no_p2p_success")}


def test_xp_gate_reasons(spark):
    tasks = make(spark, "tasks", [("T", None, 100)])
    checks = make(spark, "checks", [(i, "p", "T", D(2023, 1, 1)) for i in range(1, 7)] + [(7, "p", "U", D(2023, 1, 1))])
    p2p = make(spark, "p2p", [(1, 1, "r", "Success", 1), (2, 2, "r", "Failure", 1), (3, 3, "r", "Success", 1),
                              (4, 3, "r", "Failure", 2), (5, 4, "r", "Success", 1), (6, 5, "r", "Start", 1)])
    verter = make(spark, "verter", [(1, 4, "Failure", 1)])
    xp = make(spark, "xp", [(1, 1, 100), (2, 1, 101), (3, 2, 50), (4, 3, 50), (5, 4, 50), (6, 5, 50),
                            (7, 7, 500), (8, 1, -5)])
    got = {r["id"]: r["reason"] for r in validate_xp(xp, checks, tasks, p2p, verter).collect()}
    assert got == {1: None, 2: "over_max", 3: "p2p_failure", 4: "ambiguous", 5: "autotest_failure",
                   6: None, 7: None, 8: None}
    strict = {r["id"]: r["reason"] for r in validate_xp(xp, checks, tasks, p2p, verter, True).collect()}
    assert strict[6] == "no_p2p_success" and strict[7] == "no_p2p_success" and strict[1] is None


# ------------------------------------------------------------------- csv ---

def _write(spark, path, text):
    from schoolyard.sources import fs
    fs.write_text(spark, path, text)


def test_csv_import_header_blank_line_quotes_and_nulls(spark):
    root = work_dir(spark, "csv_edge")
    # Made-up rows: a blank first line, a quoted separator, a doubled quote,
    # a quoted empty string and an unquoted empty (null) field.
    peers_text = '\n"a;b";1999-01-02\n"say ""hi""";2000-02-29\t\n"";\n'
    _write(spark, f"{root}/peers/a.csv", peers_text)
    got = rows(read_csv(spark, "peers", f"{root}/peers", ";"))
    assert got == sorted([("a;b", D(1999, 1, 2)), ('say "hi"', D(2000, 2, 29)), ("", None)])
    _write(spark, f"{root}/headed/a.csv", "nickname,birthday\n x ,2001-01-01\n")
    assert rows(read_csv(spark, "peers", f"{root}/headed")) == [(" x ", D(2001, 1, 1))]
    assert rows(read_csv(spark, "peers", f"{root}/headed", multiline=False)) == [(" x ", D(2001, 1, 1))]


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_import_refuses_a_blank_data_line(spark, multiline):
    root = work_dir(spark, "csv_blank")
    _write(spark, f"{root}/a.csv", "\na,2001-01-01\n\nb,2001-01-01\n")
    with pytest.raises(ValueError, match="blank line"):
        read_csv(spark, "peers", f"{root}/a.csv", multiline=multiline)
    _write(spark, f"{root}/b.csv", "nickname,birthday\na,2001-01-01\n")
    assert rows(read_csv(spark, "peers", f"{root}/b.csv", multiline=multiline)) == [("a", D(2001, 1, 1))]


def test_csv_export_raw_text(spark):
    root = work_dir(spark, "csv_raw")
    df = make(spark, "peers", [(" a", None), ("b ", D(2001, 1, 1)), ("", None), (None, None), ('q"x', None), ("c,d", None), ("plain", None)])
    write_csv(df.coalesce(1), "peers", f"{root}/out")
    text = "".join(row["value"] for row in spark.read.text(f"{root}/out", wholetext=True).collect())
    assert text == 'nickname,birthday\n" a",\n"b ",2001-01-01\n"",\n,\n"q""x",\n"c,d",\nplain,\n'
    write_csv(df.where("false"), "peers", f"{root}/none")
    assert [row["value"] for row in spark.read.text(f"{root}/none").collect()] == ["nickname,birthday"]


def test_csv_export_bounds_its_files(spark, monkeypatch):
    monkeypatch.setattr("schoolyard.sources.csv.ROWS_PER_FILE", 10)
    root = work_dir(spark, "csv_files")
    df = spark.range(25).selectExpr("concat('p', id) nickname", "date'2001-01-01' birthday").coalesce(1)
    write_csv(df, "peers", f"{root}/out")
    texts = [r.value for r in spark.read.text(f"{root}/out", wholetext=True).collect()]
    assert sorted(t.count("\n") for t in texts) == [6, 11, 11]
    assert all(t.startswith("nickname,birthday\n") for t in texts)
    assert rows(read_csv(spark, "peers", f"{root}/out")) == rows(df)


def test_csv_import_splits_a_large_file(spark):
    root = work_dir(spark, "csv_split")
    _write(spark, f"{root}/a.csv", "\n" + "".join(f'"p,{i}",2001-01-01\n' for i in range(2000)))
    most = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        got = read_csv(spark, "peers", f"{root}/a.csv")
        assert got.select(F.spark_partition_id()).distinct().count() > 2
        assert rows(got) == rows(spark.range(2000).selectExpr("concat('p,', id)", "date'2001-01-01'"))
        # Blank lines are text within quotes only, also where a field crosses splits.
        long = "x\n\n" * 8000
        _write(spark, f"{root}/b.csv", f'\n"{long}",2001-01-01\nb,2001-01-01\n')
        assert rows(read_csv(spark, "peers", f"{root}/b.csv")) == [("b", D(2001, 1, 1)), (long, D(2001, 1, 1))]
        _write(spark, f"{root}/c.csv", f'\n"{long}",2001-01-01\n\nb,2001-01-01\n')
        with pytest.raises(ValueError, match="blank line"):
            read_csv(spark, "peers", f"{root}/c.csv")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)


def test_csv_import_fails_whole_file_on_bad_line(spark):
    root = work_dir(spark, "csv_bad")
    table = SnapshotTable(spark, f"{root}/p2p", SCHOOL_TABLES["p2p"])
    _write(spark, f"{root}/ok/a.csv", "\n1,1,a,Start,08:00:00\n")
    append_csv(table, "p2p", f"{root}/ok")
    for bad in ("\n2,1,a,Start,08:00:00\n3,1,a,Start,25:00:00\n", "\n2,1,a,Start\n", "\nx,1,a,Start,08:00:00\n"):
        folder = f"{root}/bad{abs(hash(bad))}"
        _write(spark, f"{folder}/a.csv", bad)
        with pytest.raises(Exception):
            append_csv(table, "p2p", folder)
    assert rows(table.read()) == [(1, 1, "a", "Start", 8 * H)]


def test_csv_round_trip_keeps_odd_text_and_times(spark):
    root = work_dir(spark, "csv_round")
    # Made-up rows with a separator, quotes, a line break, spaces, Cyrillic
    # text, an empty string, a null and a sub-second time.
    df = make(spark, "p2p", [(1, 1, "a,b", "Start", 1), (2, 1, 'q"z', "Success", 86_399_999_999),
                             (3, 1, "l\nm", None, None), (4, 1, " Ян ", "", 0)])
    write_csv(df, "p2p", f"{root}/out")
    assert rows(read_csv(spark, "p2p", f"{root}/out")) == rows(df)


def test_campus_visits_with_one_badge_holding_a_third_of_rows(spark):
    import random

    # Made-up door log: one shared badge with a third of all rows, spread
    # over many days and hours, entries and exits in an irregular order.
    rnd = random.Random(7)
    data, next_id = [], 1
    for peer, n in (("hot", 1200), ("p1", 800), ("p2", 800), ("p3", 800)):
        for _ in range(n):
            data.append((next_id, peer, D(2024, 1, 1) + dt.timedelta(days=rnd.randrange(40)),
                         rnd.randrange(24) * H + rnd.randrange(3600) * 1_000_000, rnd.choice([1, 1, 2, 2, 3])))
            next_id += 1
    tt = make(spark, "time_tracking", data)
    got = {r["entry_id"]: (r["exit_date"], r["exit_time"]) for r in A.campus_visits(tt).collect()}
    expected = {}
    for peer in {r[1] for r in data}:
        seq = sorted((r[2], r[3], r[0], r[4]) for r in data if r[1] == peer and r[4] in (1, 2))
        for i, (d, tm, rid, state) in enumerate(seq):
            if state == 1:
                nxt = seq[i + 1] if i + 1 < len(seq) else None
                expected[rid] = (nxt[0], nxt[1]) if nxt and nxt[3] == 2 else (None, None)
    assert got == expected


def test_longest_run_on_a_busy_day_matches_a_scan(spark):
    import random

    rnd = random.Random(11)
    events = [("busy", rnd.randrange(86_400) * 1_000_000, i, rnd.random() < 0.8) for i in range(3000)]
    events += [("quiet", rnd.randrange(86_400) * 1_000_000, 10_000 + i, rnd.random() < 0.5) for i in range(50)]
    df = spark.createDataFrame(events, "g string, t long, id long, ok boolean")
    expected = {}
    for g in ("busy", "quiet"):
        best = cur = 0
        for _, _, _, ok in sorted((e for e in events if e[0] == g), key=lambda e: (e[1], e[2])):
            cur = cur + 1 if ok else 0
            best = max(best, cur)
        expected[g] = best
    for width in (60_000_000, 3_600_000_000):
        got = {r["g"]: r["longest"] for r in
               longest_run(df, ["g"], ["t", "id"], (F.col("t") / width).cast("long"), "ok").collect()}
        assert got == expected, width
