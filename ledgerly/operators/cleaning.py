"""Cleaning operators: sentinels to NULL, keyword recoding, conditional updates, domain checks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerly.functions.columns import col


def decode_by_char(c: str | Column, position: str, mapping: dict[str, str], default: str = "unknown") -> Column:
    """Recode a text by its first or last character (case-sensitive); anything else is ``default``."""
    c = col(c)
    ch = F.substring(c, 1, 1) if position == "first" else F.substring(c, -1, 1)
    out = None
    for key, label in mapping.items():
        out = (F.when(ch == key, label) if out is None else out.when(ch == key, label))
    return out.otherwise(default) if out is not None else F.lit(default)


def recode_contains(c: str | Column, rules: Sequence[tuple[str, str]], lower: bool = True) -> Column:
    """First matching rule wins: a text containing ``needle`` becomes ``label``; otherwise unchanged."""
    c = col(c)
    probe = F.lower(c) if lower else c
    out = None
    for needle, label in rules:
        cond = probe.contains(needle)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(c) if out is not None else c


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """SQL ``UPDATE t SET c = e WHERE p`` as a projection; each expression sees the old row."""
    return df.withColumns({name: F.when(condition, value).otherwise(F.col(name))
                           for name, value in assignments.items()})


def add_empty_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """SQL ``ALTER TABLE t ADD COLUMN c ty``: an all-NULL column of the given type."""
    return df.withColumn(name, F.lit(None).cast(dtype))


def check_domain(c: str | Column, allowed: Iterable[str], what: str) -> Column:
    """The value itself when NULL or in ``allowed``; any other value fails the job."""
    c = col(c)
    allowed = list(allowed)
    return F.when(c.isNull() | c.isin(*allowed), c).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} outside {allowed}: '"), c, F.lit("'"))).cast("string"))
