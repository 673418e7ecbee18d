"""Ordered scans per key that do not put a whole key into one task.

A window partitioned only by a key sends every row of that key to one task,
so one busy key (a shared badge, a busy day) stalls the job. These operators
split each key into *segments* - consecutive slices of the order such as
(date, hour) - work inside segments with ordinary windows, and then link
neighbouring segments through a per-segment summary table. The summary has at
most one row per segment, which is bounded by the calendar rather than by
the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def with_next_row(df: DataFrame, keys: list[str], order: list[str], segments: list[Column],
                  carry: list[str], prefix: str = "next_") -> DataFrame:
    """Add ``{prefix}{c}`` for each ``c`` in ``carry``: the value of the next
    row of the same key in ``order`` (null on the key's last row).

    ``segments`` must be non-decreasing along ``order`` within a key, e.g.
    (date, hour of time) for an order of (date, time, id).
    """
    seg_names = [f"_seg{i}" for i in range(len(segments))]
    seg_df = df.select("*", *[s.alias(n) for s, n in zip(segments, seg_names)])
    payload = F.struct(*[F.col(c).alias(c) for c in carry])
    ordered = F.struct(*[F.col(c).alias(f"_o_{c}") for c in order], payload.alias("_p"))

    within = Window.partitionBy(*keys, *seg_names).orderBy(*order)
    inner = seg_df.withColumn("_next", F.lead(payload).over(within))

    # First row of every segment, then the first row of the following segment.
    # A second scan of the input, reduced map-side to one row per segment
    # before it is shuffled.
    firsts = seg_df.groupBy(*keys, *seg_names).agg(F.min(ordered).alias("_first"))
    across = Window.partitionBy(*keys).orderBy(*seg_names)
    links = firsts.select(*keys, *seg_names,
                          F.lead(F.col("_first._p")).over(across).alias("_seg_next"))

    linked = inner.join(links, keys + seg_names, "left")
    nxt = F.coalesce(F.col("_next"), F.col("_seg_next"))
    return linked.select(*df.columns, *[nxt[c].alias(f"{prefix}{c}") for c in carry])


def row_number_in_key(df: DataFrame, keys: list[str], segment: str, order: list[str],
                      name: str = "row_number") -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key in the
    order (``segment``, *``order``), e.g. a peer's n-th attempt at a task.

    Rows are numbered within (key, segment) and offset by the row counts of
    the key's earlier segments, taken from one row per segment.
    """
    counts = df.groupBy(*keys, segment).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(segment).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, segment, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys, segment).orderBy(*order)
    return (df.withColumn("_within", F.row_number().over(within))
              .join(offsets, keys + [segment])
              .withColumn(name, F.col("_before") + F.col("_within"))
              .drop("_before", "_within"))


def longest_run(events: DataFrame, group: list[str], order: list[str], segment: Column,
                flag: str) -> DataFrame:
    """Longest run of consecutive rows with ``flag`` true per ``group``.

    Rows are ordered by ``order`` inside a group; ``segment`` slices a group
    into consecutive parts (for example the minute of the time of day). Each
    segment is summarised by (rows without the flag, leading run, trailing
    run, longest run), and the summaries of a group are folded in order. The
    fold combines at most one summary per segment.

    Returns ``group`` columns plus ``longest`` (bigint).
    """
    ev = events.select(*group, *order, segment.alias("_seg"), F.col(flag).cast("boolean").alias("_good"))
    within = Window.partitionBy(*group, "_seg").orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Breaks seen so far in the segment: constant along a run of good rows.
    ev = ev.withColumn("_breaks", F.sum(F.when(F.col("_good"), 0).otherwise(1)).over(within))

    runs = (ev.where("_good").groupBy(*group, "_seg", "_breaks")
              .agg(F.count(F.lit(1)).alias("_len")))
    breaks = ev.groupBy(*group, "_seg").agg(F.sum(F.when(F.col("_good"), 0).otherwise(1)).alias("_n_breaks"))
    seg = (breaks.join(runs, group + ["_seg"], "left")
                 .groupBy(*group, "_seg", "_n_breaks")
                 .agg(F.coalesce(F.max("_len"), F.lit(0)).alias("_best"),
                      F.coalesce(F.sum(F.when(F.col("_breaks") == 0, F.col("_len"))), F.lit(0)).alias("_lead"),
                      F.coalesce(F.sum(F.when(F.col("_breaks") == F.col("_n_breaks"), F.col("_len"))),
                                 F.lit(0)).alias("_trail")))

    summaries = seg.groupBy(*group).agg(F.array_sort(F.collect_list(F.struct(
        F.col("_seg").alias("seg"), F.col("_n_breaks").cast("long").alias("breaks"),
        F.col("_lead").cast("long").alias("lead"), F.col("_trail").cast("long").alias("trail"),
        F.col("_best").cast("long").alias("best")))).alias("_parts"))

    zero = F.struct(F.lit(0).cast("long").alias("best"), F.lit(0).cast("long").alias("cur"))

    def merge(acc: Column, part: Column) -> Column:
        joined = acc["cur"] + part["lead"]
        unbroken = F.struct(F.greatest(acc["best"], joined).alias("best"), joined.alias("cur"))
        broken = F.struct(F.greatest(acc["best"], joined, part["best"]).alias("best"),
                          part["trail"].alias("cur"))
        return F.when(part["breaks"] == 0, unbroken).otherwise(broken)

    longest = F.aggregate("_parts", zero, merge, lambda acc: F.greatest(acc["best"], acc["cur"]))
    return summaries.select(*group, longest.alias("longest"))
