"""Loading the school tables under all declared rules.

Every given row ends up in exactly one place: in its loaded table, or in the
quarantine with the reason why it must stay out. Each table is written once, split
by that verdict.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.refusals import REASON, judge_rows, loading_order
from . import fs
from .schema import PRIMARY_KEYS, SCHOOL_TABLES
from .snapshots import SnapshotTable


class StrictLoad:
    """The tables below ``root``: loaded ones and the quarantine."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def table(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.root}/{name}", SCHOOL_TABLES[name])

    def quarantine(self, name: str) -> SnapshotTable:
        """The refused rows of a table with all their columns and the reason."""
        fields = [T.StructField(field.name, field.dataType) for field in SCHOOL_TABLES[name].fields]
        return SnapshotTable(self.spark, f"{self.root}/quarantine/{name}", T.StructType([*fields, T.StructField(REASON, T.StringType())]))

    def load(self, tables, parallel: int = 4) -> None:
        """Judge and write all ``tables`` (name -> rows), parents first.

        The loaded rows are the most that keep every rule among themselves: required
        columns are filled, states are allowed, and references name loaded rows.
        Keys held by several rows are no reason to refuse any of them.
        """
        loaded: dict[str, DataFrame] = {}

        def write(name: str) -> DataFrame:
            folder = f"{self.root}/judged/{name}-{uuid.uuid4().hex}"
            judged = judge_rows(name, tables[name], loaded)
            judged.withColumn("refused", F.col(REASON).isNotNull()).write.partitionBy("refused").parquet(folder)
            for table, part in ((self.table(name), "refused=false"), (self.quarantine(name), "refused=true")):
                if fs.exists(self.spark, f"{folder}/{part}"):
                    table.link(f"{folder}/{part}")
                else:
                    table.replace(self.spark.createDataFrame([], table.schema))
            return self.table(name).read()

        with ThreadPoolExecutor(max_workers=parallel) as pool:
            for group in loading_order():
                loaded.update(zip(group, pool.map(write, group)))

    def refusals(self) -> DataFrame:
        """(table_name, row_key, reason) of every row in the quarantine."""
        return reduce(DataFrame.unionByName, (self.quarantine(name).read().select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.col(REASON).alias("reason"))
            for name, key in PRIMARY_KEYS.items()))
