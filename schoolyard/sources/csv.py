"""Delimited-text import and export of the typed tables.

Format (both directions): fields in declared column order; dates
``yyyy-MM-dd``; times of day ``HH:mm:ss`` plus ``.ffffff`` when the
microseconds are not zero; fields quoted with ``"`` when needed and inner
quotes doubled; an unquoted empty field is null and ``""`` is the empty
string; text is kept byte for byte (no trimming).

Import reads every field as text and converts it with ANSI casts, so a value
that does not parse fails the job; a line with the wrong number of fields
fails the CSV parser (FAILFAST). The rows are appended by one write job, so
a failure anywhere leaves the table untouched. Physical line 1 of every file
is skipped, whether it is blank or a header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from ..functions.columns import time_from_text, time_text
from . import fs
from .schema import ALL_TABLES

# Columns holding a time of day (bigint microseconds in Spark, text in files).
TIME_COLUMNS = {"time"}

# Read-side null marker: a value no field can hold, so that only an unquoted
# empty field (which the parser reports as this marker) becomes null while a
# quoted empty field stays the empty string.
_NULL_MARKER = "\u0000null\u0000"

# Rows of one exported file, so that files stay small enough for one task each.
ROWS_PER_FILE = 1_000_000


def _read_options(sep: str, multiline: bool) -> dict[str, str]:
    return {"sep": sep, "quote": '"', "escape": '"', "mode": "FAILFAST",
            "multiLine": "true" if multiline else "false",
            "nullValue": _NULL_MARKER, "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def _parse(text: Column, field: T.StructField) -> Column:
    """Convert one text field to its declared type; unparsable text fails."""
    name = field.name
    if field.name in TIME_COLUMNS:
        value = time_from_text(text)
        bad = text.isNotNull() & value.isNull()
        return F.when(bad, F.raise_error(F.concat(F.lit(f"bad time in {name}: "), text))) \
                .otherwise(value).cast("long").alias(name)
    if isinstance(field.dataType, T.DateType):
        # Surrounding white space (a trailing tab, say) is allowed around a date.
        bare = F.regexp_replace(text, r"^\s+|\s+$", "")
        ok = bare.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        return F.when(text.isNotNull() & ~ok, F.raise_error(F.concat(F.lit(f"bad date in {name}: "), text))) \
                .otherwise(F.to_date(bare, "yyyy-MM-dd")).cast("date").alias(name)
    if isinstance(field.dataType, T.StringType):
        return text.alias(name)
    return text.cast(field.dataType).alias(name)


def read_csv(spark: SparkSession, table: str, path: str, sep: str = ",", multiline: bool = True) -> DataFrame:
    """Rows of the delimited file(s) at ``path`` typed as ``table``.

    Each file's first physical line is inspected on the driver (one line per
    file): a blank first line is dropped by the parser, which skips empty
    lines; a non-blank one is read as a header and dropped.

    ``multiline`` keeps quoted line breaks inside a field. Files that hold any
    are one split each; all others are split across tasks, however large.
    """
    schema = ALL_TABLES[table]
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    files = fs.list_files(spark, path)
    if not files:
        raise FileNotFoundError(path)
    blank = [f for f in files if fs.first_line(spark, f).strip("\r") == ""]
    headed = [f for f in files if f not in set(blank)]
    multiline = _has_broken_lines(spark, files, len(blank)) and multiline
    frames = []
    for group, header in ((blank, "false"), (headed, "true")):
        if group:
            frames.append(spark.read.schema(text_schema).options(**_read_options(sep, multiline))
                          .option("header", header).csv(group))
    raw = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    return raw.select(*[_parse(F.col(f.name), f) for f in schema.fields])


def _has_broken_lines(spark: SparkSession, files: list[str], n_blank_first: int) -> bool:
    """Whether some record cannot be told from its physical line alone: because of a
    line break within quotes, a stray carriage return or a line of white space only.

    Fails if a line other than a file's first is blank: the parser would skip it, but
    it has too few fields. Within quotes, blank lines are text.
    """
    text = F.col("value")
    # Quotes come in pairs, unless the line starts or ends within a quoted field.
    odd = (F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"'), F.lit("")))) % 2 == 1
    blank = text.isin("", "\r")
    lines = spark.read.option("lineSep", "\n").text(files)
    seen = lines.agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(odd).alias("odd"), F.count_if(blank).alias("blank"),
        F.count_if(text.endswith("\r")).alias("returns"),
        F.count_if(text.rlike(r"\r[\s\S]") | (text.rlike(r"^[\x00-\x20]+$") & ~blank)).alias("unclear")).first()
    n_blank = seen["blank"]
    if seen["odd"] and n_blank > n_blank_first:
        # Only lines that open or close a quoted field, and blank ones, are put in order.
        place = Window.partitionBy("file").orderBy("start", "row")
        marks = (lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                              F.monotonically_increasing_id().alias("row"), odd.alias("odd"), blank.alias("blank"))
                      .where(F.col("odd") | F.col("blank"))
                      .withColumn("quoted", F.count_if("odd").over(place) % 2 == 1))
        n_blank = marks.where(F.col("blank") & ~F.col("quoted")).count()
    if n_blank > n_blank_first:
        raise ValueError(f"blank line among the data of {', '.join(files[:3])}")
    return bool(seen["odd"] or seen["unclear"] or seen["returns"] not in (0, seen["lines"]))


def _field(text: Column, sep: str) -> Column:
    """One field as it stands in a file: null is empty, quotes where needed."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    needed = (text == "") | text.rlike(r'["\r\n]|^\s|\s$') | F.contains(text, F.lit(sep))
    return F.when(text.isNull(), F.lit("")).when(needed, quoted).otherwise(text)


def write_csv(df: DataFrame, table: str, folder: str, sep: str = ",") -> None:
    """Write ``df`` (typed as ``table``) to ``folder`` as delimited files of at
    most ``ROWS_PER_FILE`` rows, each starting with a header line of the column
    names."""
    schema = ALL_TABLES[table]
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name in TIME_COLUMNS:
            c = time_text(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        else:
            c = c.cast("string")
        cols.append(c)
    header = F.lit(sep.join(schema.fieldNames()))
    line = F.concat_ws(sep, *(_field(c, sep) for c in cols))
    # The low 33 bits of this id count the rows of a partition, which fill file after file.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % ROWS_PER_FILE == 0
    lines = df.select(F.when(first, F.concat(header, F.lit("\n"), line)).otherwise(line).alias("value"))
    if df.isEmpty():
        lines = df.sparkSession.range(1).select(header.alias("value"))
    lines.write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE).text(folder)


def append_csv(target, table: str, path: str, sep: str = ",", multiline: bool = True) -> int:
    """Append the file(s) at ``path`` to the snapshot table ``target``.

    Parsing happens inside the single write job, so one bad line fails the
    job before any snapshot is committed. Returns the new version number.
    """
    return target.append(read_csv(target.spark, table, path, sep, multiline))
