"""Cutting lineage with reliable checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import checkpoint_root


#: Whether a frame's shuffle files are deleted when its action ends.
_FREE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, free: bool = False) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back from
    there, with its lineage cut: later stages, and any recomputation after a
    lost executor, start from the written rows.

    With ``free``, the shuffles that led to the rows leave the disk at once, not
    when the driver's JVM next collects garbage."""
    checkpoint_root(df.sparkSession)
    if free:
        conf = df.sparkSession.conf
        before = conf.get(_FREE, "false")
        conf.set(_FREE, "true")
        try:
            df = df.select("*")  # a frame keeps the setting that it was made under
        finally:
            conf.set(_FREE, before)
    return df.checkpoint(eager=True)
