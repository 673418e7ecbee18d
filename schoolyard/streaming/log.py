"""Results of a stream kept as a log of what each micro-batch changed.

A micro-batch appends its changed rows once, so what it writes does not grow with what
came before. Readers take the newest rows of each key. Now and then ``compact`` puts
these into one folder, so that reading does not grow with the number of batches.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ..sources import fs

#: The column that numbers the micro-batches.
BATCH = "batch"


class BatchLog:
    """Rows of ``schema`` below ``root``; rows with the same ``keys`` replace those of
    earlier batches together. Without keys all rows stay.

    Each batch has one small file that names its data folder. It appears when the data
    are complete, and a batch that has one is never written again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str] | None = None):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, keys or []

    def _entries(self) -> list[str]:
        return [name[:-5] for name in fs.list_names(self.spark, f"{self.root}/_batches") if name.endswith(".json") and not name.startswith(".")]

    def batches(self) -> list[int]:
        """The numbers of all batches in the log."""
        return sorted(int(name) for name in self._entries() if name.isdigit())

    def has(self, batch_id: int) -> bool:
        return fs.exists(self.spark, f"{self.root}/_batches/{batch_id:010d}.json")

    def _write(self, rows: DataFrame, name: str) -> None:
        folder = f"{self.root}/data-{uuid.uuid4().hex}"
        rows.write.parquet(folder)
        fs.write_text(self.spark, f"{self.root}/_batches/{name}.json", json.dumps(folder))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write the rows of a batch, unless it is in the log already."""
        if not self.has(batch_id):
            columns = (F.col(field.name).cast(field.dataType) for field in self.schema.fields)
            self._write(rows.select(*columns, F.lit(batch_id).cast("long").alias(BATCH)), f"{batch_id:010d}")

    def _current(self) -> DataFrame:
        """The newest rows of each key, with their batch."""
        entries = self._entries()
        start = max((name for name in entries if name.startswith("until-")), default="")
        names = [name for name in entries if name.isdigit() and name > start.removeprefix("until-")] + ([start] if start else [])
        schema = T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])
        if not names:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).parquet(*(json.loads(fs.read_text(self.spark, f"{self.root}/_batches/{name}.json")) for name in names))
        if not self.keys:
            return rows
        # A key has at most one group of rows for each batch since the last compaction.
        return rows.withColumn("newest", F.max(BATCH).over(Window.partitionBy(*self.keys))).where(F.col(BATCH) == F.col("newest")).drop("newest")

    def read(self) -> DataFrame:
        return self._current().drop(BATCH)

    def compact(self) -> None:
        """Put the current rows into one folder, from which readers start."""
        batches = self.batches()
        if batches and f"until-{batches[-1]:010d}" not in self._entries():
            self._write(self._current(), f"until-{batches[-1]:010d}")
