"""Reports with arguments give the same rows from SQL, from the command line
and as a job."""

from __future__ import annotations

import datetime as dt

import pytest

from schoolyard import __main__ as cli
from schoolyard import jobs
from schoolyard.plans.report_functions import FUNCTIONS, register_report_functions

CALLS = {
    "stayed_all_day": [("in_date=2024-05-04", "DATE '2024-05-04'")],
    "finished_block": [("block=CPP", "'CPP'"), ("block=C", "'C'"), ("block=none", "'none'")],
    "block_participation": [("block1=CPP block2=DO", "'CPP', 'DO'"), ("block1=C block2=C", "'C', 'C'")],
    "completed_two_not_third": [("task1=C1_FileStats task2=C2_TextCat task3=C5_BigDecimal", "'C1_FileStats', 'C2_TextCat', 'C5_BigDecimal'")],
    "lucky_days": [("n=3", "3"), ("n=1", "1")],
    "early_arrivals": [("before=08:30:00 least=5", "'08:30:00', 5"), ("before=09:00:00.000001 least=1", "'09:00:00.000001', 1")],
    "frequent_exits": [("days=90 least=2 as_of=2024-05-31", "90, 2, DATE '2024-05-31'"), ("days=400 least=1 as_of=2024-01-01", "400, 1, DATE '2024-01-01'")],
}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_sql_equals_job(spark, request, data):
    folder = request.getfixturevalue(data)
    assert set(register_report_functions(spark, folder)) == set(CALLS) == set(FUNCTIONS)
    filled = set()
    for name, calls in CALLS.items():
        for given, values in calls:
            job = getattr(jobs, name)(spark, folder, **cli.parse_arguments(name, given.split()))
            called = spark.sql(f"SELECT * FROM {name}({values})")
            assert called.columns == job.columns
            rows = sorted(map(tuple, called.collect()))
            assert rows == sorted(map(tuple, job.collect())), (name, values)
            filled |= {name} if rows else set()
    assert data == "odd" or filled == set(CALLS)


def test_functions_are_part_of_larger_queries(spark, sf001):
    register_report_functions(spark, sf001)
    n = spark.sql("SELECT count(*) AS n FROM early_arrivals('09:00:00', 10) JOIN peers ON peer = nickname WHERE birthday IS NOT NULL").first()["n"]
    known = {row["nickname"] for row in spark.table("peers").where("birthday IS NOT NULL").collect()}
    assert n == sum(row["peer"] in known for row in jobs.early_arrivals(spark, sf001).collect()) > 0


def test_command_line_writes_the_called_report(spark, sf001, tmp_path):
    out = str(tmp_path / "early")
    assert cli.main(["early_arrivals", sf001, "--arg", "before=08:30:00", "--arg", "least=5", "--out", out]) == 0
    expected = jobs.early_arrivals(spark, sf001, dt.time(8, 30), 5)
    assert sorted(spark.read.parquet(out).collect()) == sorted(expected.collect())


@pytest.mark.parametrize("arguments", [["least"], ["lest=5"], ["least=five"]])
def test_wrong_arguments_are_refused(arguments):
    with pytest.raises(ValueError):
        cli.parse_arguments("early_arrivals", arguments)


def test_missing_arguments_are_named():
    with pytest.raises(ValueError, match="target"):
        cli.parse_arguments("publish_reviews", [])
    assert "publish_reviews" in cli.job_names() and "standard_reports" not in cli.job_names()


def test_all_calls_in_one_table(spark, sf001):
    rows = jobs.report_calls(spark, sf001).collect()
    assert {row["report"] for row in rows} == set(CALLS)
    assert all((row["peer"] is None) == (row["report"] in ("block_participation", "lucky_days")) for row in rows)
