"""Pieces shared by the streaming jobs.

Sinks are ``foreachBatch`` functions that write logs of changes (``log``) or, where
a whole table is replaced, snapshot tables tagged with the micro-batch id. A
batch that a table holds already was committed before (a replay after a restart)
and is skipped, so every table is written exactly once per batch. State that must
survive a restart lives in the streaming checkpoint (aggregation state, source
offsets) and in the committed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import fs
from ..sources.snapshots import SnapshotTable
from .log import BatchLog


def parquet_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files of ``source`` read as a stream in file order (oldest first)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def refuse_new_checkpoint(sink, checkpoint: str) -> None:
    """Fail if ``sink`` holds batches of a stream with another checkpoint.

    Batches are known by their number, and a new checkpoint numbers them from 0
    again: the sink would take its first batches for replays and drop them.
    """
    tables = [table for table in vars(sink).values() if isinstance(table, (SnapshotTable, BatchLog))]
    if any(table.batches() if isinstance(table, BatchLog) else table.tags() for table in tables) and not fs.exists(tables[0].spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{checkpoint} is new, but the stream's tables hold earlier batches; use the old checkpoint or new tables")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its source; re-raise its
    failure if it had one."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
