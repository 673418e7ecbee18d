"""Loading the school tables from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from .schema import ALL_TABLES, SCHOOL_TABLES, conform


@lru_cache(maxsize=4096)
def _stored_columns(spark: SparkSession, path: str) -> set[str]:
    """The columns that the files hold, looked up once in a session."""
    return set(spark.read.parquet(path).columns)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema.

    A column that the files lack is an error; read with a declared schema alone
    it would be all nulls. Columns are matched by name, and the projection is a
    plain select, so column pruning and filter pushdown still reach the Parquet
    scan.
    """
    schema, path = ALL_TABLES[name], f"{folder.rstrip('/')}/{name}.parquet"
    missing = sorted(set(schema.fieldNames()) - _stored_columns(spark, path))
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return conform(spark.read.schema(schema).parquet(path), schema)


class Tables:
    """Lazily loaded, declared-schema DataFrames of one folder.

    ``tables.p2p`` or ``tables["p2p"]`` reads the table on first use; nothing
    is scanned until an action runs.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in ALL_TABLES:
            raise KeyError(name)
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        return self[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced by the given frames."""
        merged = {**self._frames, **frames}
        return Tables(self.spark, self.folder, merged)

    def register_views(self, names: Iterable[str] = SCHOOL_TABLES) -> None:
        """Expose the tables to Spark SQL as temporary views under their names."""
        for name in names:
            self[name].createOrReplaceTempView(name)
