"""Physical plans of the read-only jobs: no Cartesian product, no nested-loop
join, no Python evaluation, and no window without a partition key (which
would pull a whole table into one task)."""

from __future__ import annotations

import pytest

from schoolyard import jobs

JOBS = [
    "net_transfers", "awarded_tasks", "stayed_all_day", "points_change", "points_change_net",
    "top_task_per_day", "finished_block", "friend_recommendations", "friend_top_recommendation",
    "block_participation", "birthday_checks", "completed_two_not_third", "lucky_days", "lucky_streak_days",
    "top_xp_peer", "early_arrivals", "frequent_exits", "frequent_exits_total", "early_entry_share",
    "pk_violations", "fk_violations", "null_violations", "domain_violations", "ledger_reconcile",
    "check_outcomes", "task_funnel", "open_reviews", "review_durations", "autotest_without_success",
    "duplicate_events", "peer_xp_totals", "monthly_xp", "prerequisite_violations", "reviewer_load",
    "mutual_review_pairs", "daily_occupancy", "campus_visits", "campus_hours", "reviewer_leniency",
    "approx_daily_visitors", "approx_entry_time_quantiles", "approx_top_reviewers",
    "approx_distinct_reviewers_per_task",
]

FORBIDDEN = {"CartesianProductExec", "BroadcastNestedLoopJoinExec", "BatchEvalPythonExec",
             "ArrowEvalPythonExec", "MapInPandasExec", "FlatMapGroupsInPandasExec"}


def _nodes(plan):
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))


@pytest.mark.parametrize("name", JOBS)
def test_plan_is_distributed(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().sparkPlan()
    kinds = []
    for node in _nodes(plan):
        kind = node.getClass().getSimpleName()
        kinds.append(kind)
        assert kind not in FORBIDDEN, (name, kind)
        if kind == "WindowExec":
            assert not node.partitionSpec().isEmpty(), (name, "window without partition key")
    assert "FileSourceScanExec" in kinds


def test_bucketed_layout_gives_same_results_without_shuffles(spark, sf001):
    import uuid

    from schoolyard.operators.xp_gate import validate_xp
    from schoolyard.plans import activity as A
    from schoolyard.session import work_dir
    from schoolyard.sources.layout import catalog_tables, save_bucketed
    from schoolyard.sources.tables import Tables

    database = f"school_{uuid.uuid4().hex[:8]}"
    save_bucketed(spark, sf001, database, work_dir(spark, "bucketed"), buckets=8)
    bucketed, plain = catalog_tables(spark, database), Tables(spark, sf001)
    for t_rows in (lambda t: A.check_outcomes(t.checks, t.p2p, t.verter, t.xp),
                   lambda t: validate_xp(t.xp, t.checks, t.tasks, t.p2p, t.verter)):
        assert sorted(t_rows(bucketed).collect()) == sorted(t_rows(plain).collect())
    outcomes = A.check_outcomes(bucketed.checks, bucketed.p2p, bucketed.verter, bucketed.xp)
    assert "Exchange hashpartitioning" not in outcomes._jdf.queryExecution().executedPlan().toString()
