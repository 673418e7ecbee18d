"""Streams fed out of order (newest rows first, so every later file is late)
publish the same results as the batch jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from schoolyard.operators.ledger import ledger_update
from schoolyard.plans.reports import top_task_per_day
from schoolyard.session import work_dir
from schoolyard.sources.tables import Tables
from schoolyard.streaming.common import run_to_end
from schoolyard.streaming.ledger import LedgerStream, start_ledger_stream
from schoolyard.streaming.views import PresenceSink, TopTaskSink, start_presence_stream, start_top_task_stream


def _reversed_pieces(df, column, pieces=4):
    top = df.agg(F.max(column)).first()[0]
    width = top // pieces + 1
    return [df.where((F.col(column) >= i * width) & (F.col(column) < (i + 1) * width))
            for i in reversed(range(pieces))]


def _feed_all(pieces, source):
    for p in pieces:
        p.coalesce(1).write.mode("append").parquet(source)


def test_ledger_stream_ignores_arrival_order(spark, sf001):
    t = Tables(spark, sf001)
    root = work_dir(spark, "ledger_stream_order")
    sink = LedgerStream(spark, f"{root}/sink", t.transferred_points)
    _feed_all(_reversed_pieces(t.p2p, "id"), f"{root}/source")
    run_to_end(start_ledger_stream(spark, f"{root}/source", t.checks, sink, f"{root}/checkpoint", 1))
    expected = sorted(ledger_update(t.transferred_points, t.p2p, t.checks).collect())
    assert sorted(sink.current().collect()) == expected


def test_presence_and_top_tasks_ignore_arrival_order(spark, sf001):
    t = Tables(spark, sf001)
    root = work_dir(spark, "view_stream_order")
    presence = PresenceSink(spark, f"{root}/presence")
    _feed_all(_reversed_pieces(t.time_tracking, "id"), f"{root}/doors")
    run_to_end(start_presence_stream(spark, f"{root}/doors", presence, f"{root}/cp1", 1))
    doors = t.time_tracking.where(F.col("state").isin(1, 2))
    latest = doors.groupBy("peer").agg(F.max(F.struct("date", "time", "id", "state")).alias("e"))
    expected = latest.select("peer", "e.date", "e.time", F.col("e.state") == 1)
    assert sorted(presence.current().collect()) == sorted(expected.collect())

    top = TopTaskSink(spark, f"{root}/top")
    _feed_all(_reversed_pieces(t.checks, "id"), f"{root}/checks")
    run_to_end(start_top_task_stream(spark, f"{root}/checks", top, f"{root}/cp2", 1))
    assert sorted(top.current().collect()) == sorted(top_task_per_day(t.checks).collect())


def test_sinks_skip_a_batch_delivered_twice(spark, sf001):
    from schoolyard.streaming.gates import AutotestSink, XpGateSink

    t = Tables(spark, sf001)
    root = work_dir(spark, "sink_replay")
    gate = XpGateSink(spark, f"{root}/gate", t.checks, t.tasks, t.p2p, t.verter)
    batch = t.xp
    gate(batch, 0)
    once = sorted(gate.judged().collect())
    gate(batch, 0)
    assert sorted(gate.judged().collect()) == once and len(once) == batch.count()

    tests = AutotestSink(spark, f"{root}/autotests", t.checks, t.p2p, t.verter)
    commands = t.autotest_commands
    tests(commands, 0)
    first = sorted(tests.results().collect())
    tests(commands, 0)
    tests(commands, 1)   # the same commands again under a new batch id: every seq is a replay
    assert sorted(tests.results().collect()) == first
    assert tests.autotests().count() == tests.results().where("reason IS NULL").count()


def test_late_autotest_commands_renumber_only_what_follows(spark, sf001):
    from schoolyard.operators.workflow import add_autotests
    from schoolyard.streaming.gates import AutotestSink

    t = Tables(spark, sf001)
    tests = AutotestSink(spark, work_dir(spark, "late_autotests"), t.checks, t.p2p, t.verter)
    commands = t.autotest_commands.dropDuplicates(["seq"])
    cuts = [commands.where("seq <= 100"), commands.where("seq > 100 AND seq <= 150"), commands.where("seq > 160"), commands.where("seq > 150 AND seq <= 160")]
    for number, batch in enumerate(cuts):
        tests(batch, number)
    whole = add_autotests(commands, t.checks, t.p2p, t.verter)
    assert sorted(map(str, tests.results().collect())) == sorted(map(str, whole.collect()))
    # The second batch, in order, wrote its own ids alone.
    lowest = {row["batch"]: row["seq"] for row in tests.numbers._current().groupBy("batch").agg(F.min("seq").alias("seq")).collect()}
    assert lowest[0] <= 100 < lowest[1]


def test_log_keeps_the_newest_rows_and_writes_each_batch_once(spark):
    from schoolyard.streaming.log import BatchLog

    make = lambda *rows: spark.createDataFrame(rows, "day int, task string")
    log = BatchLog(spark, work_dir(spark, "log"), make((1, "a")).schema, ["day"])
    assert log.read().count() == 0
    log.append(make((1, "a"), (1, "b"), (2, "c")), 0)
    log.append(make((1, "d")), 1)
    log.append(make((9, "never written")), 1)
    now = [(1, "d"), (2, "c")]
    assert sorted(map(tuple, log.read().collect())) == now
    log.compact()
    log.compact()
    assert sorted(map(tuple, log.read().collect())) == now and log.batches() == [0, 1]
    log.append(make((2, "e"), (3, "f")), 2)
    assert sorted(map(tuple, log.read().collect())) == [(1, "d"), (2, "e"), (3, "f")]
    assert BatchLog(spark, log.root, log.schema).has(2)
