"""Which rows of the school tables can be loaded so that every rule holds.

A refused row takes along the rows that name it, and those take along others. The
declared references order the tables, so each table is judged once, against
parents that are already settled. Only a table that refers to itself (a task and its
prerequisite) needs more: there a key stays if following its parents leads to
a row without a parent, or round a cycle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ..sources.schema import ALLOWED_VALUES, REFERENCES, SCHOOL_TABLES, required_columns
from .graph import ancestor_pairs

#: The column added to judged rows: null for those that can be loaded.
REASON = "refused_because"


def loading_order() -> list[list[str]]:
    """The tables in groups, each referring only to earlier groups and itself."""
    parents = {name: {parent for child, _, parent, _ in REFERENCES if child == name} - {name} for name in SCHOOL_TABLES}
    groups: list[list[str]] = []
    while parents:
        ready = [name for name, needed in parents.items() if not needed & set(parents)]
        groups.append(ready)
        for name in ready:
            del parents[name]
    return groups


def _own_reason(table: str) -> Column:
    """Why a row must stay out whatever the other tables hold."""
    missing = reduce(Column.__or__, (F.col(name).isNull() for name in required_columns(table)))
    reason = F.when(missing, "not_null")
    for name, column, allowed in ALLOWED_VALUES:
        if name == table:
            reason = reason.when(~F.col(column).isin(*allowed), "allowed_values")
    return reason


def _supported_keys(rows: DataFrame, key: str, column: str) -> DataFrame:
    """The keys of ``rows`` that can stay although ``column`` refers to ``key``."""
    links = (rows.where(F.col(column).isNotNull()).select(F.col(key).alias("node"), F.col(column).alias("parent")).distinct()
                 .join(rows.select(F.col(key).alias("parent")).distinct(), "parent", "left_semi"))
    above = ancestor_pairs(links)
    firm = (rows.where(F.col(column).isNull()).select(F.col(key).alias("ancestor"))
                .unionByName(above.where(F.col("node") == F.col("ancestor")).select("ancestor")).distinct())
    return (firm.select(F.col("ancestor").alias(key))
                .unionByName(above.join(firm, "ancestor", "left_semi").select(F.col("node").alias(key))).distinct())


def judge_rows(table: str, rows: DataFrame, loaded: dict[str, DataFrame]) -> DataFrame:
    """``rows`` of ``table`` with ``REASON``: not_null, allowed_values or
    foreign_key, the first that applies, or null.

    ``loaded`` has the accepted rows of all tables that ``table`` refers to. Values
    are reduced to distinct ones before they meet the parents, and only those
    without a parent come back, so busy values cost no more than others.
    """
    judged = rows.withColumn(REASON, _own_reason(table))
    for child, column, parent, key in REFERENCES:
        if child != table:
            continue
        keys = (_supported_keys(judged.where(F.col(REASON).isNull()), key, column) if parent == table
                else loaded[parent].select(key))
        lost = (rows.where(F.col(column).isNotNull()).select(F.col(column).alias("lost value")).distinct()
                    .join(keys.withColumnRenamed(key, "lost value"), "lost value", "left_anti"))
        judged = (judged.join(lost, F.col(column) == F.col("lost value"), "left")
                        .withColumn(REASON, F.coalesce(REASON, F.when(F.col("lost value").isNotNull(), "foreign_key")))
                        .drop("lost value"))
    return judged
