"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_not_value(column: str | Column, value: str) -> Column:
    """True unless the column equals ``value`` exactly; NULL counts as different."""
    column = F.col(column) if isinstance(column, str) else column
    return ~column.eqNullSafe(F.lit(value))


def name_key(column: str | Column) -> Column:
    """Typed-name comparison key: trailing spaces removed, lower case."""
    return F.lower(F.rtrim(F.col(column) if isinstance(column, str) else column))


def latest_of(value: Column, *order: Column) -> Column:
    """``value`` of the row with the greatest ``order`` tuple in a group.

    A partial aggregate: Spark combines it map-side, so a hot key costs one
    row per map task in the shuffle, not one row per input row.
    """
    return F.max_by(value, F.struct(*order))


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, NULL equal to NULL."""
    result = F.lit(False)
    for a, b in zip(left, right):
        result = result | ~a.eqNullSafe(b)
    return result


def zero_if_null(column: str) -> Column:
    """Counts missing after an outer join become 0 (bigint)."""
    return F.coalesce(F.col(column), F.lit(0)).cast("long").alias(column)
