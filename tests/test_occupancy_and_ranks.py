"""Busiest moments against a plain scan, reviewer ranks against a plain solution."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from schoolyard.plans.activity import campus_visits, peak_occupancy, recommended_reviewer_rank
from schoolyard.sources.schema import ALL_TABLES
from schoolyard.sources.tables import Tables

DAY_US = 86_400_000_000
DAY = dt.date(2024, 3, 1)


def _plain_peaks(visits) -> dict:
    """For every start of a visit on a date, count the visits under way then."""
    spans: dict[dt.date, list[tuple[int, int]]] = {}
    for row in visits.collect():
        if row["duration_us"] is None or not 0 < row["duration_us"] < DAY_US:
            continue
        if row["exit_date"] == row["entry_date"]:
            spans.setdefault(row["entry_date"], []).append((row["entry_time"], row["exit_time"]))
        else:
            spans.setdefault(row["entry_date"], []).append((row["entry_time"], DAY_US))
            if row["exit_time"]:
                spans.setdefault(row["exit_date"], []).append((0, row["exit_time"]))
    peaks = {}
    for date, found in spans.items():
        under_way = lambda time: sum(start <= time < end for start, end in found)
        top = max(under_way(start) for start, _ in found)
        peaks[date] = top, min(start for start, _ in found if under_way(start) == top)
    return peaks


def _peaks(time_tracking) -> dict:
    return {row["date"]: (row["visits"], row["first_time"]) for row in peak_occupancy(time_tracking).collect()}


def _doors(spark, visits):
    rows, number = [], 0
    for i, (start_day, start, end_day, end) in enumerate(visits):
        for day, time, state in ((start_day, start, 1), (end_day, end, 2)):
            number += 1
            rows.append((number, f"peer{i}", DAY + dt.timedelta(days=day), time, state))
    return spark.createDataFrame(rows, ALL_TABLES["time_tracking"])


def test_midnight_and_touching_visits(spark):
    hour = 3_600_000_000
    found = _peaks(_doors(spark, [
        (0, 10 * hour, 0, 11 * hour), (0, 11 * hour, 0, 12 * hour),          # one ends as the other begins
        (0, 23 * hour, 1, hour), (0, 23 * hour, 1, 0),                       # past midnight, and up to it
        (1, hour, 1, 2 * hour), (2, 5, 3, 5), (4, 7, 4, 7),                  # a whole day and no time at all do not count
        (6, 22 * hour, 7, 0)]))
    assert found == {DAY: (2, 23 * hour), DAY + dt.timedelta(days=1): (1, 0), DAY + dt.timedelta(days=6): (1, 22 * hour)}


def test_busy_day_equals_plain_scan(spark):
    draw = random.Random(6)
    visits = []
    for _ in range(900):
        start, length = draw.randrange(0, DAY_US, 7_000_000), draw.randrange(1, DAY_US // 3, 7_000_000)
        visits.append((0, start, (start + length) // DAY_US, (start + length) % DAY_US))
    doors = _doors(spark, visits)
    assert _peaks(doors) == _plain_peaks(campus_visits(doors))


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_given_door_log(spark, request, data):
    doors = Tables(spark, request.getfixturevalue(data)).time_tracking
    assert _peaks(doors) == _plain_peaks(campus_visits(doors))


def _plain_ranks(pairs: list[tuple[str, str]]) -> dict[str, float]:
    names = sorted({name for pair in pairs for name in pair})
    place = {name: i for i, name in enumerate(names)}
    n, walk = len(names), np.zeros((len(names), len(names)))
    for a, b in {pair for pair in pairs if pair[0] != pair[1]}:
        walk[place[b], place[a]] = 1
    out = walk.sum(axis=0)
    walk = np.where(out > 0, walk / np.maximum(out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * walk, np.full(n, 0.15 / n))))


def _check_ranks(recommendations):
    found = {row["peer"]: row["score"] for row in recommended_reviewer_rank(recommendations).collect()}
    expected = _plain_ranks([(row["peer"], row["recommended_peer"]) for row in recommendations.collect()])
    assert set(found) == set(expected)
    assert all(abs(found[name] / score - 1) < 1e-4 for name, score in expected.items())
    assert abs(sum(found.values()) - 1) < 1e-9


def test_ranks_of_rings_loners_and_repeats(spark):
    """Made-up recommendations: a closed ring that keeps its trust, repeats and self-praise."""
    pairs = [("a", "b"), ("b", "c"), ("c", "a"), ("d", "a"), ("d", "a"), ("d", "d"), ("e", "e"), ("f", "d"), ("f", "b"), ("g", "h")]
    _check_ranks(spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], ALL_TABLES["recommendations"]))


def test_ranks_of_given_recommendations(spark, sf001):
    _check_ranks(Tables(spark, sf001).recommendations)


def test_no_recommendations(spark):
    assert recommended_reviewer_rank(spark.createDataFrame([], ALL_TABLES["recommendations"])).count() == 0
