"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def active_at(valid_from: str | Column, valid_to: str | Column, at: Column) -> Column:
    """Half-open interval test ``valid_from <= at < valid_to``; a NULL end is open."""
    start, end = col_or(valid_from), col_or(valid_to)
    return (start <= at) & (end.isNull() | (at < end))


def date_lit(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def ts_lit(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal: wall-clock time, whatever the zone of the host or the session."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def ratio_if_positive(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """``num / den * scale`` as a double, NULL unless ``den > 0`` and ``num`` is set."""
    n, d = col_or(num).cast("double"), col_or(den).cast("double")
    return F.when(n.isNotNull() & (d > 0), n / d * F.lit(scale))


def pct_change_if_positive(now: str | Column, base: str | Column) -> Column:
    """``(now - base) / base * 100`` as a double, NULL unless ``base > 0``."""
    a, b = col_or(now).cast("double"), col_or(base).cast("double")
    return F.when(a.isNotNull() & (b > 0), (a - b) / b * 100.0)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """Double division that is NULL on a NULL or zero divisor."""
    return F.try_divide(col_or(num).cast("double"), col_or(den).cast("double"))


def decimal_text(c: str | Column) -> Column:
    """Plain decimal text with the column's scale, or '' when NULL."""
    return F.coalesce(col_or(c).cast("string"), F.lit(""))


def change_hash(cols: Iterable[str]) -> Column:
    """Lower-case hex MD5 of the values written as plain decimals joined by '|'.

    A NULL is written as the empty string, so (NULL, 5) and (5, NULL) differ
    (``concat_ws`` would skip NULLs and make them collide).
    """
    parts = [decimal_text(c) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def same_values(cols: Iterable[str], other_prefix: str) -> Column:
    """Null-safe equality of ``cols`` with ``<other_prefix><col>``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{other_prefix}{c}"))
    return cond


def blank_to_null(c: str | Column) -> Column:
    """NULL for NULL or all-blank text, otherwise the text unchanged."""
    x = col_or(c)
    return F.when(F.trim(x) != "", x)
