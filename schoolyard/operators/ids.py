"""Dense, ordered id assignment without a single-partition window.

``row_number()`` over a global order runs in one task. Instead the rows are
range-partitioned on the order, each range is numbered locally, and a running
total of the range sizes (one row per range) gives every range its offset.
The range assignment is pinned by a reliable checkpoint, so a recomputation
after a lost executor gives the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .lineage import materialise


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest value of ``column``, 0 for an empty table (one scalar)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def assign_dense_ids(df: DataFrame, order: list[str | Column], start: int = 0,
                     id_col: str = "id", num_ranges: int | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1, start + 2, ... following ``order``.

    ``order`` must be a total order of the rows (ties get an arbitrary but
    fixed sequence). The result is the same however the input is split.
    """
    spark = df.sparkSession
    ranges = num_ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = materialise(df.repartitionByRange(ranges, *order_cols)
                           .withColumn("_range", F.spark_partition_id()))
    # One row per range: bounded by the number of ranges, not by the data.
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
    )
    local = Window.partitionBy("_range").orderBy(*order_cols)
    return (ranged.join(F.broadcast(offsets), "_range")
                  .withColumn(id_col, F.lit(start).cast("long") + F.col("_offset") + F.row_number().over(local))
                  .drop("_range", "_offset"))
