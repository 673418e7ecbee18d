"""Column expressions on texts, run by Spark without Python."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: The characters that part words: blank, tab, line feed, vertical tab, form
#: feed and carriage return.
BLANKS = " \t\n\u000b\f\r"


def words(text: Column) -> Column:
    """The words of ``text`` in order; none if it is null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def without(text: Column, characters: str) -> Column:
    """``text`` without any of ``characters``."""
    return F.translate(text, characters, "")


def shingle_hashes(tokens: Column, width: int) -> Column:
    """A 64-bit hash for each run of ``width`` tokens, in order.

    ``tokens`` must be a column of the frame, not an expression: the lambda
    reads it for each element.
    """
    first = F.sequence(F.lit(0), F.size(tokens) - width)
    return F.when(F.size(tokens) >= width, F.transform(first, lambda i: F.xxhash64(*(F.get(tokens, i + k) for k in range(width))))) \
            .otherwise(F.array().cast("array<long>"))
