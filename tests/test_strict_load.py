"""Loading under all rules against removing rows one after the other."""

from __future__ import annotations

import datetime as dt

import pytest

from schoolyard import jobs
from schoolyard.session import work_dir
from schoolyard.sources.schema import ALLOWED_VALUES, REFERENCES, SCHOOL_TABLES, required_columns
from schoolyard.sources.strict import StrictLoad

DAY = dt.date(2024, 1, 1)


def _plain(tables: dict[str, list[dict]]) -> list[tuple]:
    """Refuse rows until nothing more falls out."""
    refused = []
    left = {name: [] for name in tables}
    for name, rows in tables.items():
        key = SCHOOL_TABLES[name].fieldNames()[0]
        for row in rows:
            if any(row[column] is None for column in required_columns(name)):
                refused.append((name, row[key], "not_null"))
            elif any(table == name and row[column] not in allowed for table, column, allowed in ALLOWED_VALUES):
                refused.append((name, row[key], "allowed_values"))
            else:
                left[name].append(row)
    changed = True
    while changed:
        changed = False
        for child, column, parent, parent_key in REFERENCES:
            known = {row[parent_key] for row in left[parent]}
            lost = [row for row in left[child] if row[column] is not None and row[column] not in known]
            if lost:
                changed = True
                left[child] = [row for row in left[child] if row not in lost]
                refused += [(child, row[SCHOOL_TABLES[child].fieldNames()[0]], "foreign_key") for row in lost]
    return sorted((name, None if key is None else str(key), reason) for name, key, reason in refused)


def _load(spark, tables: dict[str, list[tuple]]):
    frames = {}
    for name, schema in SCHOOL_TABLES.items():
        loose = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema.fields)
        frames[name] = spark.createDataFrame(tables.get(name, []), loose)
    load = StrictLoad(spark, work_dir(spark, "strict_test"))
    load.load(frames)
    return frames, load


def _refusals(load) -> list[tuple]:
    return sorted(map(tuple, load.refusals().collect()), key=lambda row: (row[0], row[1] or "", row[2]))


def test_refusals_spread_from_table_to_table(spark):
    """Made-up rows: one bad peer and one task without a parent take others along."""
    frames, load = _load(spark, {
        "peers": [("ann", DAY), ("bob", None), ("cid", DAY)],
        "tasks": [("root", None, 1), ("a", "root", 1), ("b", "a", 1), ("lost", " root", 1), ("below", "lost", 1), ("deeper", "below", 1),
                  ("egg", "hen", 1), ("hen", "egg", 1), ("chick", "hen", 1), ("null", "root", None), ("twice", "lost", 1), ("twice", "a", 1), ("c", "twice", 1)],
        "checks": [(1, "ann", "a", DAY), (2, "bob", "a", DAY), (3, "ann", "deeper", DAY), (4, "cid", "chick", DAY), (5, "Ann", "a", DAY)],
        "p2p": [(1, 1, "cid", "Start", 1), (2, 2, "cid", "Start", 1), (3, 3, "cid", "Start", 1), (4, 1, "bob", "Start", 1), (5, 1, "cid", "start", 1), (6, None, "cid", "start", 1)],
        "xp": [(1, 2, 5), (2, 4, 5)],
        "friends": [(1, "ann", "cid"), (2, "ann", "bob")],
    })
    plain = {name: [row.asDict() for row in frame.collect()] for name, frame in frames.items()}
    assert _refusals(load) == _plain(plain)
    assert {row["title"] for row in load.table("tasks").read().collect()} == {"root", "a", "b", "egg", "hen", "chick", "twice", "c"}
    assert load.quarantine("p2p").read().where("id = 5").first()["state"] == "start"


def test_job_returns_the_refusals(spark, sf001):
    refused = jobs.strict_load(spark, sf001)
    assert refused.columns == ["table_name", "row_key", "reason"] and refused.count() > 0
