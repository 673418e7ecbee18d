"""The chance that peers stay active, judged by what happened later."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from schoolyard.plans.retention import active_peer_model
from schoolyard.sources.schema import SCHOOL_TABLES
from schoolyard.sources.tables import Tables
from comparing import data_root

SINCE, AS_OF = dt.date(2022, 9, 1), dt.date(2024, 6, 1)


def _auc(rows) -> float:
    ranks = rows["p_active"].rank()
    n = rows["active"].sum()
    return (ranks[rows["active"]].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))


@pytest.mark.parametrize("data, area, off", [("sf0.01", 0.7, 0.08), ("sf0.1", 0.7, 0.08), ("odd", 0.6, 0.2)])
def test_quality(spark, data, area, off):
    checks = Tables(spark, str(data_root() / data)).checks
    found = active_peer_model(checks, SINCE, AS_OF).toPandas()
    known = checks.where("date between '2022-09-01' and '2024-05-31' and peer is not null").select("peer").distinct().toPandas()
    later = set(checks.where("date between '2024-06-01' and '2024-08-31'").select("peer").distinct().toPandas()["peer"])
    assert sorted(found["peer"]) == sorted(known["peer"]) and found["p_active"].between(0, 1).all()
    found["active"] = found["peer"].isin(later)
    assert _auc(found) >= area
    assert abs(found["p_active"].mean() - found["active"].mean()) <= off


def test_later_and_mistyped_dates_change_nothing(spark, sf001):
    checks = Tables(spark, sf001).checks
    known = checks.where("date between '2022-09-01' and '2024-05-31'")
    other = known.withColumn("date", F.lit(dt.date(2024, 6, 2))).union(known.withColumn("date", F.lit(dt.date(1924, 6, 2))))
    expected = {row["peer"]: row["p_active"] for row in active_peer_model(known, SINCE, AS_OF).collect()}
    found = {row["peer"]: row["p_active"] for row in active_peer_model(known.union(other), SINCE, AS_OF).collect()}
    assert found == pytest.approx(expected, abs=1e-6)


def test_little_history(spark):
    table = lambda *rows: spark.createDataFrame([(i, peer, "C1", day) for i, (peer, day) in enumerate(rows)], SCHOOL_TABLES["checks"])
    score = lambda checks, since=SINCE: {row["peer"]: row["p_active"] for row in active_peer_model(checks, since, AS_OF).collect()}
    assert score(table()) == {}
    assert score(table(("a", dt.date(2024, 5, 31)))) == {"a": 0.5}
    assert score(table(("a", dt.date(2024, 5, 1))), dt.date(2024, 4, 1)) == {"a": 0.5}
    one_kind = score(table(("a", dt.date(2023, 1, 5)), ("b", dt.date(2023, 2, 5))))
    assert set(one_kind) == {"a", "b"} and all(0 <= p <= 1 for p in one_kind.values())
