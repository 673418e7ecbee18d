"""Tables kept as numbered snapshots of Parquet folders.

A snapshot is a manifest listing the data folders that make up the table at
that version. Appending writes only the new rows to a new folder and commits
a manifest listing the previous folders plus the new one; replacing writes a
full new folder. Earlier manifests are never changed, so an earlier snapshot
keeps reading exactly as before, and a manifest appears only after its data
is completely written (the rename is the commit). Manifests may also carry
a tag, such as the number of the batch that produced the version, which
makes writers idempotent: a batch whose tag is already committed is skipped.
One writer per table is assumed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from . import fs


class DuplicateKeyError(ValueError):
    """A batch would store a key value twice."""


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    # -------------------------------------------------------------- reading
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def versions(self) -> list[int]:
        names = fs.list_names(self.spark, self._manifest_dir())
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and not n.startswith("."))

    def latest(self) -> int:
        v = self.versions()
        return v[-1] if v else 0

    def manifest(self, version: int | None = None) -> dict:
        version = self.latest() if version is None else version
        if version == 0:
            return {"version": 0, "folders": [], "tags": []}
        return json.loads(fs.read_text(self.spark, f"{self._manifest_dir()}/{version:08d}.json"))

    def tags(self) -> list[str]:
        """Tags of every committed version (for example applied batch numbers)."""
        return list(self.manifest().get("tags", []))

    def read(self, version: int | None = None) -> DataFrame:
        folders = self.manifest(version)["folders"]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    # -------------------------------------------------------------- writing
    def _write_folder(self, rows: DataFrame) -> str:
        folder = f"{self.root}/data-{uuid.uuid4().hex}"
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.mode("errorifexists").parquet(folder)
        return folder

    def _commit(self, folders: list[str], tag: str | None) -> int:
        current = self.manifest()
        version = current["version"] + 1
        tags = list(current.get("tags", [])) + ([tag] if tag is not None else [])
        body = json.dumps({"version": version, "folders": folders, "tags": tags})
        fs.write_text(self.spark, f"{self._manifest_dir()}/{version:08d}.json", body)
        return version

    def link(self, path: str, tag: str | None = None) -> int:
        """Start (or reset) the table from existing Parquet data at ``path``
        without copying it."""
        return self._commit([path], tag)

    def replace(self, rows: DataFrame, tag: str | None = None, written: list[str] | None = None) -> int:
        """Commit a version holding exactly ``rows`` and what is in the data
        folders ``written``."""
        return self._commit([*(written or []), self._write_folder(rows)], tag)

    def append(self, rows: DataFrame, key: str | None = None, tag: str | None = None) -> int:
        """Commit a version holding the current rows plus ``rows``.

        With ``key``, the whole batch is refused (nothing is written) if it
        holds a key value twice or a key value already in the table.
        """
        if key is not None:
            repeated = rows.groupBy(key).count().where(F.col("count") > 1)
            clashing = rows.select(key).join(self.read().select(key), key, "left_semi")
            bad = repeated.select(key).unionByName(clashing.select(key))
            if not bad.isEmpty():
                raise DuplicateKeyError(f"batch repeats {key} values or reuses existing ones")
        return self._commit(self.manifest()["folders"] + [self._write_folder(rows)], tag)
