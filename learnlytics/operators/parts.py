"""Tasks that don't grow with their table."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that a task sorts at most, unless a single key has more.
ROWS_PER_TASK = 250_000


def in_small_parts(rows: DataFrame, *keys: str, count: int | None = None) -> DataFrame:
    """``rows`` brought together by ``keys``, about ``ROWS_PER_TASK`` in a part; a known ``count`` saves counting them.

    Otherwise large tables are dealt to about as many tasks as there are cores, and each
    needs more memory the larger the table is.  Tables with fewer parts than cores are left as they are.
    """
    parts = -(-(rows.count() if count is None else count) // ROWS_PER_TASK)
    return rows.repartition(parts, *keys) if parts > rows.sparkSession.sparkContext.defaultParallelism else rows
