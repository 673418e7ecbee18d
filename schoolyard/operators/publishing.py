"""Applying requests to stored school tables, run after run.

The store keeps a record of every request that a run has judged, with the outcome. A
request sent again, in the same batch or a later one, is recognised by all its
values and changes nothing. Each run publishes the new rows, the points ledger and the
record together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..sources.schema import SCHOOL_TABLES
from ..sources.store import TableStore, same_row
from . import workflow as W
from .ledger import ledger_update
from .lineage import materialise

#: The tables that requests change.
PUBLISHED = ("checks", "p2p", "verter", "transferred_points")
#: The record of judged requests; ``run`` is the version that it was published in.
REQUESTS = "requests"
_VALUES = ["kind", "seq", "checked", "checker", "task", "status", "time"]
_RECORD = T.StructType([T.StructField(name, T.LongType() if name in ("seq", "time", "check_id", "run") else T.StringType())
                        for name in (*_VALUES, "check_id", "reason", "run")])


def school_store(spark: SparkSession, root: str) -> TableStore:
    """The store of published tables below ``root``."""
    return TableStore(spark, root, {**{name: SCHOOL_TABLES[name] for name in PUBLISHED}, REQUESTS: _RECORD})


def _new_requests(store: TableStore, version: int, requests: DataFrame, kind: str) -> DataFrame:
    """The requests that no earlier run has judged."""
    asked = requests.withColumns({"kind": F.lit(kind)} | ({} if "checker" in requests.columns else {"checker": F.lit(None).cast("string")}))
    judged = store.read(REQUESTS, version).where(F.col("kind") == kind)
    return materialise(asked.join(judged, same_row(asked, judged, _VALUES), "left_anti").select(requests.columns))


def _record(outcomes: DataFrame, kind: str, run: int) -> DataFrame:
    checker = F.col("checker") if "checker" in outcomes.columns else F.lit(None).cast("string")
    return outcomes.select(F.lit(kind).alias("kind"), "seq", "checked", checker.alias("checker"), "task", "status", "time",
                           "check_id", "reason", F.lit(run).cast("long").alias("run"))


def publish_reviews(store: TableStore, requests: DataFrame, peers: DataFrame, tasks: DataFrame, as_of: dt.date) -> int:
    """Apply review requests in order of seq; returns the version that holds them.

    Starts open checks dated ``as_of``, results go to the latest check, and the ledger
    gains the points. Without a new request nothing is published.
    """
    version = store.latest()
    new = _new_requests(store, version, requests, "review")
    if new.isEmpty():
        return version
    checks = store.read("checks", version)
    outcomes = materialise(W.review_batch(new, peers, tasks, checks, store.read("p2p", version), as_of))
    opened, reviews = W.batch_checks(outcomes), W.batch_reviews(outcomes)
    ledger = ledger_update(store.read("transferred_points", version), reviews, checks.unionByName(opened))
    return store.publish({"checks": opened, "p2p": reviews, REQUESTS: _record(outcomes, "review", version + 1)},
                         {"transferred_points": ledger}, based_on=version)


def publish_autotests(store: TableStore, requests: DataFrame) -> int:
    """Apply autotest requests, each to the latest check that passed review in the
    store; returns the version that holds them."""
    version = store.latest()
    new = _new_requests(store, version, requests, "autotest")
    if new.isEmpty():
        return version
    outcomes = materialise(W.add_autotests(new, *(store.read(name, version) for name in ("checks", "p2p", "verter"))))
    return store.publish({"verter": W.added_autotests(outcomes), REQUESTS: _record(outcomes, "autotest", version + 1)}, {}, based_on=version)


def changed_checks(store: TableStore, since: int) -> DataFrame:
    """The checks that gained review or autotest rows after version ``since``.

    Columns: check_id, peer, task, date, p2p_added and verter_added (new rows), and
    review_state and autotest_state, those of the check's last rows.
    """
    added = lambda name: (store.added(name, since).select("check_id", *(F.lit(int(name == other)).alias(f"{other}_added") for other in ("p2p", "verter"))))
    gains = (added("p2p").unionByName(added("verter")).groupBy("check_id")
             .agg(F.sum("p2p_added").alias("p2p_added"), F.sum("verter_added").alias("verter_added")))
    ids = gains.select("check_id")
    last = lambda name, column: (store.read(name).join(ids, "check_id", "left_semi").groupBy("check_id")
                                 .agg(F.max_by("state", "id").alias(column)))
    return (gains.join(store.read("checks").withColumnRenamed("id", "check_id"), "check_id")
                 .join(last("p2p", "review_state"), "check_id", "left").join(last("verter", "autotest_state"), "check_id", "left")
                 .select("check_id", "peer", "task", "date", "p2p_added", "verter_added", "review_state", "autotest_state"))
