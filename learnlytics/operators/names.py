"""Dimension rows derived from the visit log.

Each course, activity and class keeps the name of its most recent visit.
"Most recent" is a partial maximum of the struct ``(enter_ms, name...)``,
so the result does not depend on row order, repeats or late rows, and a hot
course (a welcome video holding a large share of the log) collapses
map-side before the shuffle.

:func:`log_digest` computes all of it in one pass: one row per (course,
class, activity) seen in the log, carrying the latest real course, activity
and class names of that combination.  The maximum is associative, so the
dimension tables and the validation evidence follow from the (small) digest
exactly as from the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_not_value, latest_of
from .clean import ACTIVITY_NAME_PLACEHOLDER, COURSE_NAME_PLACEHOLDER


def course_name_candidates(log: DataFrame) -> DataFrame:
    """Rows whose course name is real: neither NULL nor the placeholder."""
    return log.filter(F.col("course_name").isNotNull() & is_not_value("course_name", COURSE_NAME_PLACEHOLDER))


def latest_course_names(log: DataFrame, with_order: bool = False) -> DataFrame:
    """One row per course: the name on its latest visit, ties to the greatest name.

    ``with_order=True`` also returns ``name_ms``, the winning visit's time,
    so that a later merge can refuse a name from an older visit.
    """
    grouped = course_name_candidates(log).groupBy("course_id").agg(
        F.max(F.struct(F.col("enter_ms"), F.col("course_name"))).alias("w"))
    columns = [F.col("course_id"), F.col("w.course_name").alias("course_name")]
    if with_order:
        columns.append(F.col("w.enter_ms").alias("name_ms"))
    return grouped.select(*columns)


def activity_name_candidates(log: DataFrame) -> DataFrame:
    """Rows whose activity name is real: neither NULL nor the placeholder."""
    return log.filter(F.col("activity_name").isNotNull()
                      & is_not_value("activity_name", ACTIVITY_NAME_PLACEHOLDER))


def latest_activity_names(log: DataFrame, with_order: bool = False) -> DataFrame:
    """One row per (course, activity): name and type of its latest visit.

    Ties go to the greatest name, then the greatest type, so an activity
    whose type changed still gets one row.
    """
    grouped = activity_name_candidates(log).groupBy("course_id", "activity_id").agg(
        F.max(F.struct(F.col("enter_ms"), F.col("activity_name"), F.col("activity_type"))).alias("w"))
    columns = [F.col("course_id"), F.col("activity_id"),
               F.col("w.activity_name").alias("activity_name"), F.col("w.activity_type").alias("activity_type")]
    if with_order:
        columns.append(F.col("w.enter_ms").alias("name_ms"))
    return grouped.select(*columns)


def latest_class_names(log: DataFrame, with_order: bool = False) -> DataFrame:
    """One row per class: course and name of its latest visit with a class name.

    Ties go to the greatest class name, then the greatest course id.
    """
    grouped = log.filter(F.col("class_name").isNotNull()).groupBy("class_id").agg(
        F.max(F.struct(F.col("enter_ms"), F.col("class_name"), F.col("course_id"))).alias("w"))
    columns = [F.col("w.course_id").alias("course_id"), F.col("class_id"), F.col("w.class_name").alias("class_name")]
    if with_order:
        columns.append(F.col("w.enter_ms").alias("name_ms"))
    return grouped.select(*columns)


def log_digest(log: DataFrame) -> DataFrame:
    """One row per (course, class, activity) of the log with the latest real names of each kind.

    ``course_w``, ``activity_w`` and ``class_w`` are the latest (time, name...)
    structs among rows with a real name of that kind (NULL when none);
    ``named_activity`` tells whether some row names the activity with
    something other than the placeholder (NULL counts as other).
    """
    real_course = F.col("course_name").isNotNull() & is_not_value("course_name", COURSE_NAME_PLACEHOLDER)
    real_activity = F.col("activity_name").isNotNull() & is_not_value("activity_name", ACTIVITY_NAME_PLACEHOLDER)
    # Greatest structs are found by sorting, greatest times by hashing: only the last visit under each set of names is sorted.
    last = log.groupBy("course_id", "class_id", "activity_id", "course_name", "class_name", "activity_name", "activity_type").agg(
        F.max("enter_ms").alias("enter_ms"))
    return last.groupBy("course_id", "class_id", "activity_id").agg(
        F.max(F.when(real_course, F.struct("enter_ms", "course_name"))).alias("course_w"),
        F.max(F.when(real_activity, F.struct("enter_ms", "activity_name", "activity_type"))).alias("activity_w"),
        F.max(F.when(F.col("class_name").isNotNull(), F.struct("enter_ms", "class_name", "course_id"))).alias("class_w"),
        F.max(is_not_value("activity_name", ACTIVITY_NAME_PLACEHOLDER)).alias("named_activity"))


def learners_and_activities(log: DataFrame) -> DataFrame:
    """In one scan, (course_id, class_id, user_id) of every learner and (course_id, activity_id, named) of every activity.

    ``named`` tells whether some visit has a real name for the activity; activity_id is NULL in the rows of learners.
    """
    real = F.col("activity_name").isNotNull() & is_not_value("activity_name", ACTIVITY_NAME_PLACEHOLDER)
    return log.groupingSets([["course_id", "class_id", "user_id"], ["course_id", "activity_id"]],
                            "course_id", "class_id", "user_id", "activity_id").agg(F.max(real).alias("named"))


def course_names_from_digest(digest: DataFrame, with_order: bool = False) -> DataFrame:
    """:func:`latest_course_names` from a :func:`log_digest`."""
    grouped = digest.filter(F.col("course_w").isNotNull()).groupBy("course_id").agg(F.max("course_w").alias("w"))
    columns = [F.col("course_id"), F.col("w.course_name").alias("course_name")]
    return grouped.select(*columns, *([F.col("w.enter_ms").alias("name_ms")] if with_order else []))


def activity_names_from_digest(digest: DataFrame, with_order: bool = False) -> DataFrame:
    """:func:`latest_activity_names` from a :func:`log_digest`."""
    grouped = (digest.filter(F.col("activity_w").isNotNull()).groupBy("course_id", "activity_id")
               .agg(F.max("activity_w").alias("w")))
    columns = [F.col("course_id"), F.col("activity_id"), F.col("w.activity_name").alias("activity_name"),
               F.col("w.activity_type").alias("activity_type")]
    return grouped.select(*columns, *([F.col("w.enter_ms").alias("name_ms")] if with_order else []))


def class_names_from_digest(digest: DataFrame, with_order: bool = False) -> DataFrame:
    """:func:`latest_class_names` from a :func:`log_digest`."""
    grouped = digest.filter(F.col("class_w").isNotNull()).groupBy("class_id").agg(F.max("class_w").alias("w"))
    columns = [F.col("w.course_id").alias("course_id"), F.col("class_id"), F.col("w.class_name").alias("class_name")]
    return grouped.select(*columns, *([F.col("w.enter_ms").alias("name_ms")] if with_order else []))


def extract_classes(log: DataFrame) -> DataFrame:
    """Distinct (course, class, class name) triples; a renamed class appears once per name."""
    return log.select("course_id", "class_id", "class_name").distinct()


def extract_enrollment(log: DataFrame) -> DataFrame:
    """Distinct (class, user) pairs: any visit enrols, however short."""
    return log.select("class_id", "user_id").distinct()


def activity_names_by_id(activities: DataFrame) -> DataFrame:
    """One name per activity id; if several courses list it, the greatest course id wins."""
    return activities.groupBy("activity_id").agg(
        latest_of(F.col("activity_name"), F.col("course_id")).alias("activity_name"))

