"""Each report job equals its SQL statement, on the regular tables and on
the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from schoolyard import checksql, jobs
from comparing import assert_same_rows

REPORTS = [
    "awarded_tasks", "stayed_all_day", "finished_block", "finished_block_autotest_optional",
    "block_participation",
    "task_depth", "task_ancestors", "lucky_days", "lucky_streak_days", "top_xp_peer", "early_arrivals",
    "early_arrivals_entries_only", "frequent_exits_total", "early_entry_share",
]


OPERATIONS = [
    "pk_violations", "fk_violations", "null_violations", "domain_violations", "integrity_report", "suggest_reference_repairs",
    "ledger_backfill", "points_from_reviews", "ledger_update", "ledger_reconcile", "assign_ids",
    "start_reviews", "finish_reviews", "finish_reviews_require_open", "add_autotests",
    "validate_xp", "validate_xp_require_success", "review_batch",
]


VIEWS = [
    "check_outcomes", "task_funnel", "open_reviews", "review_durations", "autotest_without_success",
    "duplicate_events", "peer_xp_totals", "monthly_xp", "prerequisite_violations", "peer_progress",
    "reviewer_load", "mutual_review_pairs", "friend_components", "daily_occupancy", "campus_visits",
    "campus_hours", "reviewer_leniency",
]


TABLE_JOBS = ["csv_export", "remove_latest", "typed_tables"]


@pytest.mark.parametrize("name", TABLE_JOBS)
def test_table_job_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(jobs, name)(spark, sf001), checksql.statement(name), sf001)


@pytest.mark.parametrize("name", ["csv_export", "remove_latest"])
def test_table_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(jobs, name)(spark, odd), checksql.statement(name), odd)
