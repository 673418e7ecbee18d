"""Loading the school from delimited seed files.

The nine base tables are read with their declared schemas and written as
tables; the points ledger is then backfilled from the loaded review log and
written too. Loading never applies the ledger update rule or the XP gate.
The summary gives, per table, the rows written and the number of integrity
violations found in the written data.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.ledger import ledger_backfill
from ..operators.quality import integrity_report
from .csv import read_csv
from .schema import SCHOOL_TABLES
from .snapshots import SnapshotTable

# Tables loaded from files; the ledger is derived after them.
SEED_TABLES = [name for name in SCHOOL_TABLES if name != "transferred_points"]


def load_seed(spark: SparkSession, files: dict[str, str], target_root: str, sep: str = ",",
              parallel: int = 4, multiline: bool = True) -> DataFrame:
    """Load ``files`` (table -> path) into tables below ``target_root``.

    Returns (table_name, rows, violations), one row per table. With
    ``multiline=False`` large files without quoted line breaks are split.
    """
    def load(name: str) -> DataFrame:
        table = SnapshotTable(spark, f"{target_root}/{name}", SCHOOL_TABLES[name])
        table.replace(read_csv(spark, name, files[name], sep, multiline))
        return table.read()

    # The nine loads are independent write jobs, submitted side by side.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        loaded: dict[str, DataFrame] = dict(zip(SEED_TABLES, pool.map(load, SEED_TABLES)))
    ledger = SnapshotTable(spark, f"{target_root}/transferred_points", SCHOOL_TABLES["transferred_points"])
    ledger.replace(ledger_backfill(loaded["p2p"], loaded["checks"]))
    loaded["transferred_points"] = ledger.read()

    counts = reduce(lambda a, b: a.unionByName(b), [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in loaded.items()])
    violations = integrity_report(loaded).groupBy("table_name").agg(F.count(F.lit(1)).alias("violations"))
    return (counts.join(violations, "table_name", "left")
                  .select("table_name", F.col("rows").cast("long"),
                          F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations")))
