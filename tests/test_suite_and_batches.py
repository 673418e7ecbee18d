"""The report suite, mixed review batches and ledger laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from schoolyard import jobs
from schoolyard.operators import ledger as L
from schoolyard.operators import workflow as W
from schoolyard.sources.tables import Tables


def test_report_suite_counts_each_report(spark, sf001):
    counts = {r["report"]: r["row_count"] for r in jobs.report_suite(spark, sf001).collect()}
    expected = {name: df.count() for name, df in jobs.standard_reports(spark, sf001).items()}
    assert counts == expected and len(counts) == 17


def test_points_change_sums_to_zero(spark, sf001):
    for df in (jobs.points_change(spark, sf001), jobs.points_change_net(spark, sf001),
               jobs.points_from_reviews(spark, sf001)):
        assert df.agg(F.sum("points_change")).first()[0] == 0


def test_ledger_update_in_pieces_equals_one_batch(spark, sf001):
    t = Tables(spark, sf001)
    whole = sorted(L.ledger_update(t.transferred_points, t.p2p, t.checks).collect())
    ledger = t.transferred_points
    for lo, hi in ((0, 5000), (5000, 9000), (9000, 10**12)):
        piece = t.p2p.where((F.col("id") > lo) & (F.col("id") <= hi))
        ledger = L.ledger_update(ledger, piece, t.checks).checkpoint()
    assert sorted(ledger.collect()) == whole


def test_review_batch_agrees_with_separate_starts_and_finishes(spark, sf001):
    """On a batch where every finish names a (peer, task) that already has a
    check, the mixed batch gives the same starts and finishes as the separate
    operations, except for the shared p2p numbering."""
    t = Tables(spark, sf001)
    mixed = W.review_batch(t.review_commands, t.peers, t.tasks, t.checks, t.p2p, jobs.REVIEW_DAY)
    starts = W.start_reviews(t.review_commands, t.peers, t.tasks, t.checks, t.p2p, jobs.REVIEW_DAY)
    m_starts = mixed.where(F.col("status") == "Start").select("seq", "check_id", "reason")
    assert sorted(m_starts.collect()) == sorted(starts.select("seq", "check_id", "reason").collect())
    ids = [r["p2p_id"] for r in mixed.where(F.col("reason").isNull()).collect()]
    top = t.p2p.agg(F.max("id")).first()[0]
    assert sorted(ids) == list(range(top + 1, top + 1 + len(ids)))
    bad = mixed.where(~F.col("status").isin("Start", "Success", "Failure"))
    assert bad.where(F.col("reason") != "bad_status").count() == 0


def test_reports_are_queryable_from_sql(spark, sf001):
    from schoolyard.plans.sql_surface import register_report_views

    names = register_report_views(spark, sf001)
    assert len(names) == 17
    negative = spark.sql("SELECT count(*) AS n FROM points_change WHERE points_change < 0").first()["n"]
    direct = jobs.points_change(spark, sf001).where("points_change < 0").count()
    assert negative == direct
    joined = spark.sql("SELECT a.peer FROM awarded_tasks a JOIN peers p ON p.nickname = a.peer LIMIT 5")
    assert joined.count() == 5


def _replay_commands(commands, peers, tasks, checks, p2p, as_of):
    """Brute force: apply the commands one by one in seq order."""
    known_peers = {r["nickname"] for r in peers}
    known_tasks = {r["title"] for r in tasks}
    latest = {}
    for r in checks:
        key = (r["peer"], r["task"])
        latest[key] = max(latest.get(key, r["id"]), r["id"])
    next_check = max([r["id"] for r in checks], default=0)
    next_p2p = max([r["id"] for r in p2p], default=0)
    once = {}
    for r in commands:
        once.setdefault(r["seq"], r)
    out = {}
    for seq in sorted(once):
        c = once[seq]
        check_id = p2p_id = day = reason = None
        if c["status"] == "Start":
            if c["checked"] not in known_peers:
                reason = "unknown_peer"
            elif c["checker"] not in known_peers:
                reason = "unknown_checker"
            elif c["task"] not in known_tasks:
                reason = "unknown_task"
            else:
                next_check += 1
                check_id, day = next_check, as_of
                latest[(c["checked"], c["task"])] = next_check
        elif c["status"] in ("Success", "Failure"):
            if c["checker"] not in known_peers:
                reason = "unknown_checker"
            elif (c["checked"], c["task"]) not in latest:
                reason = "no_check"
            else:
                check_id = latest[(c["checked"], c["task"])]
        else:
            reason = "bad_status"
        if reason is None:
            next_p2p += 1
            p2p_id = next_p2p
        out[seq] = (check_id, p2p_id, day, reason)
    return out



@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_review_batch_equals_sequential_replay(spark, request, which):
    folder = request.getfixturevalue(which)
    t = Tables(spark, folder)
    got = {r["seq"]: (r["check_id"], r["p2p_id"], r["date"], r["reason"])
           for r in W.review_batch(t.review_commands, t.peers, t.tasks, t.checks, t.p2p, jobs.REVIEW_DAY).collect()}
    expected = _replay_commands(t.review_commands.collect(), t.peers.collect(), t.tasks.collect(),
                                t.checks.select("id", "peer", "task").collect(), t.p2p.select("id").collect(),
                                jobs.REVIEW_DAY)
    assert got == expected


def test_command_line_lists_and_runs_jobs(spark, sf001, capsys):
    from schoolyard.__main__ import job_names, main

    names = job_names()
    assert {"top_task_per_day", "integrity_report", "campus_visits", "review_outcome_model"} <= set(names)
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(names) and all(line.split()[0] in names for line in listed)
    assert main(["top_xp_peer", sf001, "--show", "1"]) == 0
