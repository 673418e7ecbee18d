"""Session helpers: building a session and finding shared scratch space.

Jobs that persist intermediate tables (snapshots, stream sinks, lineage cuts)
write them below the folder named by ``spark.checkpoint.dir``, which on a
cluster is shared storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: AQE re-plans joins and partition counts from
# runtime sizes and splits skewed join partitions; UTC keeps dates stable.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "schoolyard",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir``; the SparkContext's checkpoint folder is
    aligned with it so that ``DataFrame.checkpoint`` writes there as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current is None:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        return current
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/schoolyard/{name}-{uuid.uuid4().hex[:12]}"
