"""A bucketed layout of the school tables for repeated reporting.

Most jobs join the review, autotest and XP logs to ``checks`` on the check
id and aggregate them per check. Saved as catalog tables bucketed (and
sorted) on that key with one bucket count, those joins and aggregations read
co-located buckets and need no shuffle; the other tables are saved plain.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from .schema import SCHOOL_TABLES, conform
from .tables import Tables, read_table

# The check id column of each table bucketed on it.
CHECK_KEYS = {"checks": "id", "p2p": "check_id", "verter": "check_id", "xp": "check_id"}


def save_bucketed(spark: SparkSession, folder: str, database: str, target: str, buckets: int = 64) -> list[str]:
    """Save the ten tables of ``folder`` as tables of ``database`` stored
    below ``target``; returns the table names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{target.rstrip('/')}'")
    for name in SCHOOL_TABLES:
        writer = (read_table(spark, folder, name).write.mode("errorifexists").format("parquet")
                  .option("path", f"{target.rstrip('/')}/{name}"))
        if name in CHECK_KEYS:
            writer = writer.bucketBy(buckets, CHECK_KEYS[name]).sortBy(CHECK_KEYS[name])
        writer.saveAsTable(f"{database}.{name}")
    return list(SCHOOL_TABLES)


def catalog_tables(spark: SparkSession, database: str) -> Tables:
    """The tables of ``database`` with their declared schemas, for the jobs'
    DataFrame functions."""
    frames = {name: conform(spark.table(f"{database}.{name}"), schema) for name, schema in SCHOOL_TABLES.items()}
    return Tables(spark, "", frames)
