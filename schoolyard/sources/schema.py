"""Declared schemas of the school tables and of the command batches.

The declarations are the single source of truth for column order, types and
nullability, for the integrity rules (keys, references, required columns,
allowed values) and for CSV layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()

# The ten school tables, in declared column order. Times of day are bigint
# microseconds since midnight. Only tasks.parent_task may be null.
SCHOOL_TABLES: dict[str, T.StructType] = {
    "peers": _struct(("nickname", S, False), ("birthday", D, False)),
    "tasks": _struct(("title", S, False), ("parent_task", S, True), ("max_xp", I, False)),
    "checks": _struct(("id", L, False), ("peer", S, False), ("task", S, False), ("date", D, False)),
    "p2p": _struct(("id", L, False), ("check_id", L, False), ("checking_peer", S, False),
                   ("state", S, False), ("time", L, False)),
    "verter": _struct(("id", L, False), ("check_id", L, False), ("state", S, False), ("time", L, False)),
    "transferred_points": _struct(("id", L, False), ("checking_peer", S, False),
                                  ("checked_peer", S, False), ("points_amount", I, False)),
    "friends": _struct(("id", L, False), ("peer_1", S, False), ("peer_2", S, False)),
    "recommendations": _struct(("id", L, False), ("peer", S, False), ("recommended_peer", S, False)),
    "xp": _struct(("id", L, False), ("check_id", L, False), ("xp_amount", I, False)),
    "time_tracking": _struct(("id", L, False), ("peer", S, False), ("date", D, False),
                             ("time", L, False), ("state", I, False)),
}

# Command batches, mirroring the arguments of the review and autotest writes.
COMMAND_TABLES: dict[str, T.StructType] = {
    "review_commands": _struct(("seq", L, False), ("checked", S, False), ("checker", S, False),
                               ("task", S, False), ("status", S, False), ("time", L, False)),
    "mixed_commands": _struct(("seq", L, False), ("checked", S, False), ("checker", S, False),
                              ("task", S, False), ("status", S, False), ("time", L, False)),
    "autotest_commands": _struct(("seq", L, False), ("checked", S, False), ("task", S, False),
                                 ("status", S, False), ("time", L, False)),
}

ALL_TABLES: dict[str, T.StructType] = {**SCHOOL_TABLES, **COMMAND_TABLES}

# Primary key of each school table: its first column.
PRIMARY_KEYS: dict[str, str] = {name: schema.fieldNames()[0] for name, schema in SCHOOL_TABLES.items()}

# The fourteen declared references: (child table, column, parent table, parent column).
REFERENCES: list[tuple[str, str, str, str]] = [
    ("tasks", "parent_task", "tasks", "title"),
    ("checks", "peer", "peers", "nickname"),
    ("checks", "task", "tasks", "title"),
    ("p2p", "check_id", "checks", "id"),
    ("p2p", "checking_peer", "peers", "nickname"),
    ("verter", "check_id", "checks", "id"),
    ("transferred_points", "checking_peer", "peers", "nickname"),
    ("transferred_points", "checked_peer", "peers", "nickname"),
    ("friends", "peer_1", "peers", "nickname"),
    ("friends", "peer_2", "peers", "nickname"),
    ("recommendations", "peer", "peers", "nickname"),
    ("recommendations", "recommended_peer", "peers", "nickname"),
    ("xp", "check_id", "checks", "id"),
    ("time_tracking", "peer", "peers", "nickname"),
]

# Review and autotest states, and door directions (1 = in, 2 = out).
CHECK_STATES = ("Start", "Success", "Failure")
RESULT_STATES = ("Success", "Failure")
DOOR_IN, DOOR_OUT = 1, 2
ALLOWED_VALUES: list[tuple[str, str, tuple]] = [
    ("p2p", "state", CHECK_STATES),
    ("verter", "state", CHECK_STATES),
    ("time_tracking", "state", (DOOR_IN, DOOR_OUT)),
]

# Names used for data types in the schema registry.
TYPE_NAMES = {T.StringType: "string", T.LongType: "bigint", T.IntegerType: "int", T.DateType: "date"}


def required_columns(table: str) -> list[str]:
    """Columns that must not be null."""
    return [f.name for f in SCHOOL_TABLES[table].fields if not f.nullable]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: declared order, names and types.

    Columns are matched by name; casts run under ANSI rules, so a value that
    does not fit its declared type fails the job instead of turning null.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def schema_registry(spark) -> DataFrame:
    """One row per declared column of the ten school tables."""
    rows = [
        (table, field.name, position, TYPE_NAMES[type(field.dataType)], field.nullable)
        for table, schema in SCHOOL_TABLES.items()
        for position, field in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, nullable boolean")


def registered_columns(spark) -> DataFrame:
    """The registry as the registered views show it: names, positions and
    types from each view's schema, nullability as declared (file sources
    report every column as nullable; required columns are enforced by the
    null rule of the integrity checks)."""
    rows = []
    for table, declared in SCHOOL_TABLES.items():
        view = spark.table(table).schema
        for position, (field, want) in enumerate(zip(view.fields, declared.fields), start=1):
            if field.name != want.name or type(field.dataType) is not type(want.dataType):
                raise ValueError(f"view {table} does not match its declared schema at {field.name}")
            rows.append((table, field.name, position, TYPE_NAMES[type(field.dataType)], want.nullable))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, nullable boolean")
