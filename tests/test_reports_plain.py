"""Reports against plain loops over the given tables."""

from __future__ import annotations

from collections import Counter

import pytest

from schoolyard import jobs
from schoolyard.sources.tables import Tables


@pytest.fixture(params=["sf001", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_top_recommendation_of_friends(spark, folder):
    t = Tables(spark, folder)
    circles: dict[str, set[str]] = {}
    for row in t.friends.collect():
        for peer, friend in ((row["peer_1"], row["peer_2"]), (row["peer_2"], row["peer_1"])):
            circles.setdefault(peer, set()).add(friend)
    picks: dict[str, list[str]] = {}
    for row in t.recommendations.collect():
        picks.setdefault(row["peer"], []).append(row["recommended_peer"])
    expected = set()
    for peer, friends in circles.items():
        votes = Counter(pick for friend in friends for pick in picks.get(friend, []) if None not in (peer, friend, pick) and pick != peer)
        expected |= {(peer, pick, n) for pick, n in votes.items() if n == max(votes.values())}
    found = [tuple(row) for row in jobs.friend_top_recommendation(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_shares_of_birthday_reviews(spark, folder):
    t = Tables(spark, folder)
    states: dict[int, set[str]] = {}
    for row in t.p2p.collect():
        states.setdefault(row["check_id"], set()).add(row["state"])
    peers = [(row["nickname"], row["birthday"]) for row in t.peers.collect()]
    found: dict[str, set[str]] = {}
    for row in t.checks.collect():
        if any(name == row["peer"] and day and row["date"] and (day.month, day.day) == (row["date"].month, row["date"].day) for name, day in peers):
            found.setdefault(row["peer"], set()).update(states.get(row["id"], set()))
    share = lambda state: 100 * sum(state in found.get(name, set()) for name, _ in peers) // len(peers)
    expected = [(share("Success"), share("Failure"))] if any(found.values()) else []
    assert [tuple(row) for row in jobs.birthday_checks(spark, folder).collect()] == expected


def test_next_tasks(spark, folder):
    t = Tables(spark, folder)
    awarded = {row["check_id"] for row in t.xp.collect()}
    earned = {(row["peer"], row["task"]) for row in t.checks.collect() if row["id"] in awarded}
    tasks = [(row["title"], row["parent_task"]) for row in t.tasks.collect() if row["title"] is not None]
    titles = {title for title, _ in tasks}
    expected = {(peer, title) for peer in {row["nickname"] for row in t.peers.collect()} - {None} for title, parent in tasks
                if (peer, title) not in earned and (parent is None or parent in titles and (peer, parent) in earned)}
    found = [tuple(row) for row in jobs.next_tasks(spark, folder).collect()]
    assert len(found) == len(expected) > 0 and set(found) == expected
