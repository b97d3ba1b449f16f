"""Row numbers within groups that stay parallel when one group is huge.

A window partitioned by a group sends the whole group to one task, and a
class can hold a large share of all rows.  :func:`rank_within` instead sorts
all rows by group and order over range partitions, so a group spreads over
as many of them as its size needs.  The sorted rows are written once with
their place in their partition; a row's rank is then that place plus what
its group has in earlier partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import write_new_table

#: ``monotonically_increasing_id`` has the row's place in its partition in the low 33 bits, the partition above them.
PLACE_BITS = 33


def rank_within(frame: DataFrame, group: list[str], order: list[Column], rank: str, size: str | None = None) -> DataFrame:
    """``frame`` plus ``rank``: 1-based position within ``group`` by ``order`` (a total order).

    With ``size``, also the number of rows of the group.  NULL is a group like any other.
    """
    ranged = frame.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    placed = write_new_table(ranged.withColumn("_at", F.monotonically_increasing_id()),
                             new_work_dir(frame.sparkSession, "ranked"))
    part = F.shiftright("_at", PLACE_BITS)
    # One row per group and partition that holds some of it.
    runs = placed.groupBy(*group, part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("_at").alias("_rows"))
    whole = Window.partitionBy(*group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(*[F.col(c).alias(f"_run_{c}") for c in group], "_part", "_first",
                       F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                       F.sum("_rows").over(whole).alias("_size"))
    same_run = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_run_{c}")) for c in group], part == F.col("_part"))
    columns = [(F.col("_at") - F.col("_first") + F.col("_before") + 1).alias(rank)]
    if size:
        columns.append(F.col("_size").alias(size))
    return placed.join(runs, same_run).select(*frame.columns, *columns)
