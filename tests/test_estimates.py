"""Estimates and the review-outcome model, checked against exact answers
within their stated error bounds."""

from __future__ import annotations

import pandas as pd
import pytest

from schoolyard import jobs
from schoolyard.plans.model import labelled_checks
from schoolyard.sources.tables import Tables
from comparing import data_root, duck_for

EXACT_DAILY_VISITORS = "SELECT date, count(DISTINCT peer) AS n FROM time_tracking GROUP BY date"
EXACT_REVIEWERS_PER_TASK = """
SELECT c.task, count(DISTINCT p.checking_peer) AS n
FROM p2p p JOIN checks c ON c.id = p.check_id GROUP BY c.task
"""
START_COUNTS = "SELECT checking_peer, count(*) AS n FROM p2p WHERE state = 'Start' GROUP BY 1"
ENTRY_TIMES = """
SELECT strftime(date, '%Y-%m') AS month, time FROM time_tracking WHERE state = 1
"""


def _within(est: dict, exact: dict, rel: float) -> None:
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= rel * v, (k, est[k], v)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_daily_visitors_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    est = {r["date"]: r["visitors_estimate"] for r in jobs.approx_daily_visitors(spark, folder).collect()}
    exact = dict(duck_for(folder).execute(EXACT_DAILY_VISITORS).fetchall())
    _within(est, exact, 0.05)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_reviewers_per_task_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    est = {r["task"]: r["reviewers_estimate"]
           for r in jobs.approx_distinct_reviewers_per_task(spark, folder).collect()}
    exact = dict(duck_for(folder).execute(EXACT_REVIEWERS_PER_TASK).fetchall())
    _within(est, exact, 0.05)


def test_top_reviewers_within_bounds(spark, sf001):
    got = {r["checking_peer"]: r["reviews"] for r in jobs.approx_top_reviewers(spark, sf001).collect()}
    counts = dict(duck_for(sf001).execute(START_COUNTS).fetchall())
    total = sum(counts.values())
    e = 0.001 * total
    tenth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
    assert len(got) == min(10, len(counts))
    for peer, n in got.items():
        assert abs(n - counts[peer]) <= e
        assert counts[peer] >= tenth - 2 * e
    for peer, n in counts.items():
        if n > tenth + 2 * e:
            assert peer in got


def test_entry_time_quantiles_within_rank_error(spark, sf001):
    got = jobs.approx_entry_time_quantiles(spark, sf001).toPandas()
    times = duck_for(sf001).execute(ENTRY_TIMES).fetchdf()
    assert set(got["month"]) == set(times["month"])
    for _, row in got.iterrows():
        values = times.loc[times["month"] == row["month"], "time"]
        n = len(values)
        for q, col in ((0.1, "q10"), (0.5, "q50"), (0.9, "q90")):
            v = row[col]
            assert v in set(values)
            assert (values < v).sum() <= q * n + 0.01 * n
            assert (values <= v).sum() >= q * n - 0.01 * n


def _auc(labels: pd.Series, scores: pd.Series) -> float:
    ranks = scores.rank()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1"])
def test_review_outcome_model_quality(spark, folder_name):
    folder = str(data_root() / folder_name)
    scores = jobs.review_outcome_model(spark, folder).toPandas()
    t = Tables(spark, folder)
    truth = labelled_checks(t.checks, t.p2p).where("date between '2024-03-01' and '2024-08-31'").toPandas()
    merged = truth.merge(scores, left_on="id", right_on="check_id", how="left")
    assert len(scores) == len(truth) and merged["p_success"].notna().all()
    assert scores["p_success"].between(0, 1).all()
    assert _auc(merged["label"], merged["p_success"]) >= 0.68
    assert abs(merged["p_success"].mean() - merged["label"].mean()) <= 0.05
