"""Requests applied to stored tables in several runs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from schoolyard import jobs
from schoolyard.operators import publishing as P
from schoolyard.session import work_dir
from schoolyard.sources.schema import ALL_TABLES
from schoolyard.sources.store import PublishedMeanwhile
from schoolyard.sources.tables import Tables

DAY = dt.date(2024, 9, 1)


def _small_school(spark):
    """Two tasks, three made-up peers and one passed check."""
    make = lambda name, rows: spark.createDataFrame(rows, ALL_TABLES[name])
    store = P.school_store(spark, work_dir(spark, "small_school"))
    store.publish({"checks": make("checks", [(7, "ann", "A1", dt.date(2024, 1, 5))]),
                   "p2p": make("p2p", [(3, 7, "bob", "Start", 10), (4, 7, "bob", "Success", 20)]),
                   "transferred_points": make("transferred_points", [(1, "bob", "ann", 1)])}, {}, based_on=0)
    peers = make("peers", [(name, dt.date(2000, 1, 1)) for name in ("ann", "bob", "cid")])
    return store, peers, make("tasks", [("A1", None, 100), ("A2", "A1", 100)]), make


def test_runs_go_on_from_each_other(spark):
    store, peers, tasks, make = _small_school(spark)
    reviews = make("review_commands", [
        (1, "ann", "cid", "A2", "Start", 100), (2, "ann", "cid", "A2", "Success", 200), (2, "ann", "cid", "A2", "Success", 200),
        (3, "ann", "nobody", "A2", "Start", 300), (4, "cid", "bob", "A1", "Failure", 400)])
    autotests = make("autotest_commands", [(1, "ann", "A2", "Start", 500), (2, "cid", "A1", "Start", 600)])
    first = store.latest()
    second = P.publish_reviews(store, reviews, peers, tasks, DAY)
    # The autotest attaches to a check that exists only since the run before.
    third = P.publish_autotests(P.school_store(spark, store.root), autotests)
    assert (second, third) == (first + 1, first + 2)
    assert P.publish_reviews(P.school_store(spark, store.root), reviews, peers, tasks, DAY) == third
    assert P.publish_autotests(store, autotests.unionByName(autotests)) == third

    assert sorted(map(tuple, store.read("checks").collect())) == [(7, "ann", "A1", dt.date(2024, 1, 5)), (8, "ann", "A2", DAY)]
    assert [tuple(row) for row in store.read("p2p").orderBy("id").collect()][2:] == [(5, 8, "cid", "Start", 100), (6, 8, "cid", "Success", 200)]
    assert [tuple(row) for row in store.read("verter").collect()] == [(1, 8, "Start", 500)]
    assert sorted(tuple(row)[1:] for row in store.read("transferred_points").collect()) == [("bob", "ann", 1), ("cid", "ann", 1)]
    reasons = {(row["kind"], row["seq"]): row["reason"] for row in store.read(P.REQUESTS).collect()}
    assert reasons == {("review", 1): None, ("review", 2): None, ("review", 3): "unknown_checker", ("review", 4): "no_check",
                       ("autotest", 1): None, ("autotest", 2): "no_p2p_success"}
    assert [tuple(row) for row in P.changed_checks(store, first).collect()] == [(8, "ann", "A2", DAY, 2, 1, "Success", "Start")]


def test_a_number_used_again_is_a_new_request(spark):
    store, peers, tasks, make = _small_school(spark)
    for time in (100, 101):
        P.publish_reviews(store, make("review_commands", [(1, "ann", "cid", "A2", "Start", time)]), peers, tasks, DAY)
    assert store.read("checks").count() == 3


def test_all_tables_change_together_or_not_at_all(spark):
    store, peers, tasks, make = _small_school(spark)
    before, rows = store.latest(), store.read("checks").collect()
    broken = store.read("p2p").withColumn("time", F.raise_error(F.lit("the disk is gone")).cast("long"))
    with pytest.raises(Exception, match="the disk is gone"):
        store.publish({"checks": make("checks", [(9, "cid", "A1", DAY)]), "p2p": broken}, {}, based_on=before)
    assert store.latest() == before and store.read("checks").collect() == rows
    P.publish_reviews(store, make("review_commands", [(1, "ann", "cid", "A2", "Start", 1)]), peers, tasks, DAY)
    with pytest.raises(PublishedMeanwhile):
        store.publish({"checks": make("checks", [(9, "cid", "A1", DAY)])}, {}, based_on=before)
    assert store.read("checks", before).collect() == rows


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_three_runs_over_the_given_tables(spark, request, data):
    folder, target = request.getfixturevalue(data), work_dir(spark, "three_runs")
    changed = jobs.publish_review_runs(spark, folder, target).collect()
    store, t = P.school_store(spark, target), Tables(spark, folder)
    assert store.latest() == 3
    for name in ("checks", "p2p", "verter"):
        assert t[name].exceptAll(store.read(name)).isEmpty()
    gained = store.read("p2p").count() - t.p2p.count(), store.read("verter").count() - t.verter.count()
    assert gained == (sum(row["p2p_added"] for row in changed), sum(row["verter_added"] for row in changed))
    assert len({row["check_id"] for row in changed}) == len(changed) > 0 or data == "odd"
