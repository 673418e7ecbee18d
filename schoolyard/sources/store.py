"""School tables in a folder of the caller's, published together.

A version is one file that lists the data folders of every table. It is put in place
after all data are written, so readers see the changes to all tables or none, and
whoever read an earlier version keeps it. New rows go into new folders; only
replaced tables are written whole. One writer at a time is assumed, and a second one
that publishes in between makes the first fail.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from . import fs


class PublishedMeanwhile(RuntimeError):
    """Another writer has published since this one read the tables."""


class TableStore:
    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType]):
        self.spark, self.root, self.schemas = spark, root.rstrip("/"), schemas

    def latest(self) -> int:
        """The number of the last published version, 0 if there is none."""
        names = fs.list_names(self.spark, f"{self.root}/_versions")
        return max((int(name[:-5]) for name in names if name.endswith(".json") and not name.startswith(".")), default=0)

    def _folders(self, version: int) -> dict[str, list[str]]:
        if version == 0:
            return {}
        return json.loads(fs.read_text(self.spark, f"{self.root}/_versions/{version:08d}.json"))

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema = self.schemas[name]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def read(self, name: str, version: int | None = None) -> DataFrame:
        """A table as of ``version``, by default the latest."""
        return self._read(name, self._folders(self.latest() if version is None else version).get(name, []))

    def added(self, name: str, since: int) -> DataFrame:
        """The rows appended to a table after version ``since``; only these are read."""
        earlier = set(self._folders(since).get(name, []))
        return self._read(name, [folder for folder in self._folders(self.latest()).get(name, []) if folder not in earlier])

    def _publish(self, folders: dict[str, list[str]], version: int) -> int:
        if self.latest() != version - 1:
            raise PublishedMeanwhile(f"version {version} of {self.root} exists already")
        fs.write_text(self.spark, f"{self.root}/_versions/{version:08d}.json", json.dumps(folders))
        return version

    def start(self, paths: dict[str, str]) -> None:
        """Begin with existing Parquet data, without copying them. Does nothing if
        the store has a version already."""
        if self.latest() == 0:
            self._publish({name: [path] for name, path in paths.items()}, 1)

    def publish(self, append: dict[str, DataFrame], replace: dict[str, DataFrame], based_on: int) -> int:
        """Publish new rows and replaced tables as the version after ``based_on``."""
        folders = self._folders(based_on)
        for name, rows in {**append, **replace}.items():
            folder = f"{self.root}/{name}/data-{uuid.uuid4().hex}"
            rows.select(*(F.col(field.name).cast(field.dataType) for field in self.schemas[name].fields)).write.parquet(folder)
            folders[name] = [folder] if name in replace else folders.get(name, []) + [folder]
        return self._publish(folders, based_on + 1)


def same_row(left: DataFrame, right: DataFrame, columns: list[str]):
    """A join condition: the rows agree in ``columns``, nulls included."""
    return reduce(lambda a, b: a & b, (left[name].eqNullSafe(right[name]) for name in columns))
