"""Small file operations through Hadoop's FileSystem API, so the same code
works on local disks, HDFS and object stores reachable from the cluster."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files matching a path or glob, recursively for folders; hidden and
    marker files (``_`` or ``.`` prefixes) are skipped."""
    fs, p = _fs(spark, pattern)
    statuses = fs.globStatus(p) or []
    out: list[str] = []
    stack = list(statuses)
    while stack:
        st = stack.pop()
        name = str(st.getPath().getName())
        if name.startswith(("_", ".")):
            continue
        if st.isDirectory():
            stack.extend(fs.listStatus(st.getPath()))
        else:
            out.append(str(st.getPath().toString()))
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: a hidden temporary file renamed
    into place."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + str(p.getName()) + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        raise OSError(f"could not commit {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def first_line(spark: SparkSession, path: str) -> str:
    """The first physical line of a file, without reading the rest."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
        return "" if line is None else str(line)
    finally:
        stream.close()
