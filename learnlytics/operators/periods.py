"""Names as they were: the periods in which each course, class and activity had a name, and visits with the name of their time.

A name holds from the first visit that shows it until one shows another.  Visits are first compared within
the hour, so a course with a large share of the log is no single task's work, and only the
visits that change something go on to be compared across hours.  What is left is a row for each renaming.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import write_new_table
from .names import activity_name_candidates, course_name_candidates

HOUR_MS = 3_600_000
ALWAYS, FOREVER = -(2**63), 2**63 - 1


def name_periods(named: DataFrame, keys: list[str], name: str) -> DataFrame:
    """(keys, name, from_ms, until_ms): when each of ``named``'s names held, ``until_ms`` not included.

    ``named`` are the visits with a usable name.  Of several names in one millisecond the greatest holds.  The first
    period of a key also covers all time before it, and its last one all time after.
    """
    shown = named.groupBy(*keys, "enter_ms").agg(F.max(name).alias(name))
    hour = Window.partitionBy(*keys, "_hour").orderBy("enter_ms")
    ever = Window.partitionBy(*keys).orderBy("enter_ms")
    changes = shown.withColumn("_hour", F.floor(F.col("enter_ms") / HOUR_MS))
    for window in (hour, ever):
        changes = changes.withColumn("_before", F.lag(name).over(window)).filter(F.col("_before").isNull() | (F.col("_before") != F.col(name)))
    begins = F.when(F.lag("enter_ms").over(ever).isNull(), F.lit(ALWAYS)).otherwise(F.col("enter_ms"))
    return changes.select(*keys, name, begins.alias("from_ms"), F.lead("enter_ms", 1, FOREVER).over(ever).alias("until_ms"))


def with_name_of_the_time(visits: DataFrame, periods: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``visits`` with the ``name`` that held for their ``keys`` at ``enter_ms``; NULL if there is none."""
    then = periods.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col(name).alias(f"_{name}"), "from_ms", "until_ms")
    same = reduce(Column.__and__, [F.col(k) == F.col(f"_{k}") for k in keys])
    held = same & (F.col("enter_ms") >= F.col("from_ms")) & (F.col("enter_ms") < F.col("until_ms"))
    return visits.drop(name).join(then, held, "left").withColumnRenamed(f"_{name}", name).drop(*[f"_{k}" for k in keys], "from_ms", "until_ms")


def visits_with_names(log: DataFrame) -> DataFrame:
    """Every visit with the course, class and activity names that held at its time.

    Placeholders and missing names are never shown; a visit from before the first real name gets that one.
    The periods are written first: a few rows for each course, class and activity, which adaptive execution
    broadcasts as long as they are small.
    """
    kinds = [(course_name_candidates(log), ["course_id"], "course_name"), (log.filter("class_name is not null"), ["class_id"], "class_name"),
             (activity_name_candidates(log), ["course_id", "activity_id"], "activity_name")]
    visits = log.select("source_row", "user_id", "course_id", "class_id", "activity_id", "enter_ms")
    for named, keys, name in kinds:
        periods = write_new_table(name_periods(named, keys, name), new_work_dir(log.sparkSession, f"{name}-periods"))
        visits = with_name_of_the_time(visits, periods, keys, name)
    return visits.select("source_row", "user_id", "course_id", "course_name", "class_id", "class_name", "activity_id", "activity_name", "enter_ms")
