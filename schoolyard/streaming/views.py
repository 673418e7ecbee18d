"""Views kept current while their logs stream in, late rows included.

- presence: each peer's latest valid door event by (date, time, id) and
  whether it was an entry. The streaming state keeps one maximum per peer.
- top tasks per day: per (date, task) check counts kept in streaming state;
  each micro-batch writes the changed counts and the top tasks of the days it
  touched, so a late check updates its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ..sources.schema import DOOR_IN, DOOR_OUT, SCHOOL_TABLES
from .common import parquet_stream, refuse_new_checkpoint
from .log import BatchLog

PRESENCE_SCHEMA = T.StructType([
    T.StructField("peer", T.StringType()), T.StructField("last_date", T.DateType()),
    T.StructField("last_time", T.LongType()), T.StructField("inside", T.BooleanType()),
])


class PresenceSink:
    def __init__(self, spark: SparkSession, root: str):
        self.table = BatchLog(spark, f"{root}/presence", PRESENCE_SCHEMA, ["peer"])

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        self.table.append(updates, batch_id)

    def current(self) -> DataFrame:
        return self.table.read()


def start_presence_stream(spark: SparkSession, source: str, sink: PresenceSink, checkpoint: str,
                          max_files_per_trigger: int | None = None):
    refuse_new_checkpoint(sink, checkpoint)
    doors = parquet_stream(spark, source, SCHOOL_TABLES["time_tracking"], max_files_per_trigger)
    latest = (doors.where(F.col("state").isin(DOOR_IN, DOOR_OUT)).groupBy("peer")
                   .agg(F.max(F.struct("date", "time", "id", "state")).alias("e")))
    updates = latest.select("peer", F.col("e.date").alias("last_date"), F.col("e.time").alias("last_time"),
                            (F.col("e.state") == DOOR_IN).alias("inside"))
    return (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                   .foreachBatch(sink).trigger(availableNow=True).start())


COUNT_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("task", T.StringType()),
    T.StructField("amount", T.LongType()),
])


class TopTaskSink:
    def __init__(self, spark: SparkSession, root: str):
        self.counts = BatchLog(spark, f"{root}/counts", COUNT_SCHEMA, ["date", "task"])
        self.top = BatchLog(spark, f"{root}/top", COUNT_SCHEMA, ["date"])

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        self.counts.append(updates, batch_id)
        if not self.top.has(batch_id):
            # Only the days this batch touched are recomputed and written.
            days = updates.select("date").distinct()
            counts = self.counts.read().join(days, "date", "left_semi")
            best = counts.withColumn("_top", F.max("amount").over(Window.partitionBy("date")))
            self.top.append(best.where(F.col("amount") == F.col("_top")).drop("_top"), batch_id)

    def current(self) -> DataFrame:
        return self.top.read()


def start_top_task_stream(spark: SparkSession, source: str, sink: TopTaskSink, checkpoint: str,
                          max_files_per_trigger: int | None = None):
    refuse_new_checkpoint(sink, checkpoint)
    checks = parquet_stream(spark, source, SCHOOL_TABLES["checks"], max_files_per_trigger)
    counts = checks.groupBy("date", "task").agg(F.count(F.lit(1)).alias("amount"))
    return (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(sink).trigger(availableNow=True).start())
