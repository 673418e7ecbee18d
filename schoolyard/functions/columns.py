"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
NOON_US = 12 * HOUR_US

# A task's block is the shortest non-empty prefix of its title that is
# followed by a digit ("CPP1_x" is "CPP"); titles without one have no block.
_BLOCK_PATTERN = r"(?s)^(.+?)[0-9]"


def block_of(title: Column | str) -> Column:
    """Block of a task title, or null when the title has no such prefix."""
    return F.nullif(F.regexp_extract(F.col(title) if isinstance(title, str) else title,
                                     _BLOCK_PATTERN, 1), F.lit(""))


def month_label(date: Column | str) -> Column:
    """The date as ``yyyy-MM``."""
    return F.date_format(F.col(date) if isinstance(date, str) else date, "yyyy-MM")


def round_half_up_percent(part: Column, whole: Column) -> Column:
    """round(100 * part / whole) with halves rounded up, for non-negative
    counts and a positive whole: floor((200 * part + whole) / (2 * whole)).

    The quotient is at most 100, so the double division is exact at every
    integer boundary for any whole below 10**13.
    """
    num = part.cast("long") * 200 + whole.cast("long")
    return F.floor(num / (whole.cast("long") * 2)).cast("long")


def truncated_percent(part: Column, whole: Column) -> Column:
    """100 * part / whole truncated to a whole number, for non-negative counts
    and a positive whole (integer division)."""
    return F.floor((part.cast("long") * 100) / whole.cast("long")).cast("long")


def micros_of(time: dt.time) -> int:
    """A time of day as microseconds since midnight."""
    return time.hour * HOUR_US + time.minute * MINUTE_US + time.second * SECOND_US + time.microsecond


def time_text(micros: Column | str) -> Column:
    """Microseconds since midnight as ``HH:mm:ss``, plus ``.ffffff`` when the
    sub-second part is not zero."""
    us = F.col(micros) if isinstance(micros, str) else micros
    whole = F.format_string(
        "%02d:%02d:%02d",
        (us / HOUR_US).cast("long"),
        F.pmod((us / MINUTE_US).cast("long"), F.lit(60)),
        F.pmod((us / SECOND_US).cast("long"), F.lit(60)),
    )
    frac = F.pmod(us, F.lit(SECOND_US))
    return F.when(us.isNull(), F.lit(None).cast("string")) \
        .when(frac == 0, whole) \
        .otherwise(F.concat(whole, F.lit("."), F.lpad(frac.cast("string"), 6, "0")))


_TIME_PATTERN = r"^([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,6}))?$"


def time_from_text(text: Column | str) -> Column:
    """Parse ``HH:mm:ss[.ffffff]`` into microseconds since midnight.

    Null for a null input; null as well for text that is not a valid time of
    day, which callers treat as a parse failure. The text is validated by one
    pattern match and the fields are then read at fixed positions.
    """
    t = F.col(text) if isinstance(text, str) else text
    h = F.substring(t, 1, 2).cast("long")
    m = F.substring(t, 4, 2).cast("long")
    s = F.substring(t, 7, 2).cast("long")
    frac = F.rpad(F.substring(t, 10, 6), 6, "0").cast("long")
    value = h * HOUR_US + m * MINUTE_US + s * SECOND_US + frac
    in_range = (h < 24) & (m < 60) & (s < 60)
    return F.when(t.rlike(_TIME_PATTERN), F.when(in_range, value))
