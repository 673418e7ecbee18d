"""Review commands applied continuously as they arrive.

Each micro-batch takes the commands whose ``seq`` was not applied before
(replays are skipped), judges them as one mixed batch against the current
checks and review tables (``operators.workflow.review_batch``), and commits,
each tagged with the micro-batch id: the outcomes, the new checks, the new
review rows and the updated ledger. On a replayed batch every table that
already holds the tag is left alone and the rest are completed from the
committed outcomes, so a stop between two commits never loses or repeats a
row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.ledger import ledger_update
from ..operators.workflow import BATCH_COLUMNS, batch_checks, batch_reviews, review_batch
from ..sources.schema import COMMAND_TABLES
from ..sources.snapshots import SnapshotTable
from .common import parquet_stream, refuse_new_checkpoint

OUTCOME_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("checked", T.StringType()),
    T.StructField("checker", T.StringType()), T.StructField("task", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("time", T.LongType()),
    T.StructField("check_id", T.LongType()), T.StructField("p2p_id", T.LongType()),
    T.StructField("date", T.DateType()), T.StructField("reason", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


class ReviewCommandSink:
    """``checks``, ``p2p`` and ``ledger`` are snapshot tables holding the
    current state; ``root`` receives the outcome table."""

    def __init__(self, spark: SparkSession, root: str, peers: DataFrame, tasks: DataFrame,
                 checks: SnapshotTable, p2p: SnapshotTable, ledger: SnapshotTable, as_of: dt.date):
        self.spark = spark
        self.peers, self.tasks, self.as_of = peers, tasks, as_of
        self.checks, self.p2p, self.ledger = checks, p2p, ledger
        self.outcomes = SnapshotTable(spark, f"{root}/outcomes", OUTCOME_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tag = str(batch_id)
        if tag not in self.outcomes.tags():
            fresh = batch.dropDuplicates(["seq"]).join(self.outcomes.read().select("seq"), "seq", "left_anti")
            judged = review_batch(fresh, self.peers, self.tasks, self.checks.read(), self.p2p.read(), self.as_of)
            self.outcomes.append(judged.select(*BATCH_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("long")),
                                 tag=tag)
        mine = self.outcomes.read().where(F.col("batch_id") == batch_id).drop("batch_id")
        if tag not in self.checks.tags():
            self.checks.append(batch_checks(mine), tag=tag)
        if tag not in self.p2p.tags():
            self.p2p.append(batch_reviews(mine), tag=tag)
        if tag not in self.ledger.tags():
            self.ledger.replace(ledger_update(self.ledger.read(), batch_reviews(mine), self.checks.read()), tag=tag)

    def results(self) -> DataFrame:
        return self.outcomes.read().drop("batch_id")


def start_review_command_stream(spark: SparkSession, source: str, sink: ReviewCommandSink, checkpoint: str,
                                max_files_per_trigger: int | None = None):
    refuse_new_checkpoint(sink, checkpoint)
    commands = parquet_stream(spark, source, COMMAND_TABLES["review_commands"], max_files_per_trigger)
    return (commands.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
                    .trigger(availableNow=True).start())
