"""Awards and autotest commands validated as they stream in.

- XP awards are judged against per-check evidence (task maxima, review
  results, autotest failures) computed once from the static tables and
  persisted; accepted awards go to ``awards`` and rejected ones, with their
  reason, to ``quarantine``.
- Autotest commands skip any ``seq`` already judged (replays), are judged
  by the batch rules, and are numbered by ``seq`` rank after the largest
  autotest id. Verdicts go to ``judged``, ids to ``numbers``: those of the new
  commands and, if some came late, of the commands behind them.

Each table is written once per micro-batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.ids import assign_dense_ids, max_id
from ..operators.workflow import AUTOTEST_COLUMNS, added_autotests, judge_autotests
from ..operators.xp_gate import GATE_COLUMNS, check_evidence, judge_awards
from ..sources.schema import COMMAND_TABLES, SCHOOL_TABLES
from ..sources.snapshots import SnapshotTable
from .common import parquet_stream, refuse_new_checkpoint
from .log import BatchLog

JUDGED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("check_id", T.LongType()),
    T.StructField("xp_amount", T.IntegerType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
])


class XpGateSink:
    def __init__(self, spark: SparkSession, root: str, checks: DataFrame, tasks: DataFrame,
                 p2p: DataFrame, verter: DataFrame):
        self.spark = spark
        # Per-check evidence from the static tables, computed once per stream.
        frame = check_evidence(checks, tasks, p2p, verter)
        self.evidence = SnapshotTable(spark, f"{root}/evidence", frame.schema)
        if self.evidence.latest() == 0:
            self.evidence.replace(frame)
        self.awards = BatchLog(spark, f"{root}/awards", SCHOOL_TABLES["xp"])
        self.quarantine = BatchLog(spark, f"{root}/quarantine", JUDGED_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        judged = judge_awards(batch, self.evidence.read())
        self.awards.append(judged.where("accepted").select("id", "check_id", "xp_amount"), batch_id)
        self.quarantine.append(judged.where(~F.col("accepted")), batch_id)

    def judged(self) -> DataFrame:
        """Union of accepted and quarantined awards."""
        accepted = self.awards.read().select("id", "check_id", "xp_amount", F.lit(True).alias("accepted"),
                                             F.lit(None).cast("string").alias("reason"))
        return accepted.unionByName(self.quarantine.read()).select(*GATE_COLUMNS)


def start_xp_gate_stream(spark: SparkSession, xp_source: str, sink: XpGateSink, checkpoint: str,
                         max_files_per_trigger: int | None = None):
    refuse_new_checkpoint(sink, checkpoint)
    awards = parquet_stream(spark, xp_source, SCHOOL_TABLES["xp"], max_files_per_trigger)
    return (awards.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
                  .trigger(availableNow=True).start())


JUDGED_COMMAND_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("checked", T.StringType()),
    T.StructField("task", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("time", T.LongType()), T.StructField("check_id", T.LongType()),
    T.StructField("reason", T.StringType()),
])
NUMBER_SCHEMA = T.StructType([T.StructField("seq", T.LongType()), T.StructField("verter_id", T.LongType())])


class AutotestSink:
    """Commands are judged once, when their ``seq`` is first seen; a
    command's verdict depends only on the static tables. Ids are given by rank of
    ``seq`` among all accepted commands, after the largest static autotest id. New
    commands are appended with their ids; one that comes late moves up the ids
    behind it, and only these are written again, so the outcomes do not depend on
    the order in which commands arrived."""

    def __init__(self, spark: SparkSession, root: str, checks: DataFrame, p2p: DataFrame, verter: DataFrame):
        self.spark = spark
        self.checks, self.p2p = checks, p2p
        self.base_id = max_id(verter)
        self.judged = BatchLog(spark, f"{root}/judged", JUDGED_COMMAND_SCHEMA, ["seq"])
        self.numbers = BatchLog(spark, f"{root}/numbers", NUMBER_SCHEMA, ["seq"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if not self.judged.has(batch_id):
            fresh = batch.dropDuplicates(["seq"]).join(self.judged.read().select("seq"), "seq", "left_anti")
            self.judged.append(judge_autotests(fresh, self.checks, self.p2p), batch_id)
        if not self.numbers.has(batch_id):
            accepted, numbered = self.judged.read().where(F.col("reason").isNull()).select("seq"), self.numbers.read()
            lowest = accepted.join(numbered, "seq", "left_anti").agg(F.min("seq")).first()[0]
            behind = accepted.where(F.col("seq") >= F.lit(lowest))
            before = numbered.where(F.col("seq") < F.lit(lowest)).count()
            self.numbers.append(assign_dense_ids(behind, ["seq"], self.base_id + before, "verter_id"), batch_id)

    def results(self) -> DataFrame:
        """One outcome row for each command so far."""
        return self.judged.read().join(self.numbers.read(), "seq", "left").select(*AUTOTEST_COLUMNS)

    def autotests(self) -> DataFrame:
        """The new autotest rows so far."""
        return added_autotests(self.results())


def start_autotest_stream(spark: SparkSession, source: str, sink: AutotestSink, checkpoint: str,
                          max_files_per_trigger: int | None = None):
    refuse_new_checkpoint(sink, checkpoint)
    commands = parquet_stream(spark, source, COMMAND_TABLES["autotest_commands"], max_files_per_trigger)
    return (commands.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
                    .trigger(availableNow=True).start())
