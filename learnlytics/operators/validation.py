"""Validation of submitted works against what the visit log proves.

A work is valid when its user is enrolled in its class (some visit of that
user in that class) and its activity belongs to a course the class belongs
to.  The proof is kept as three evidence tables, each far smaller than the
log and growing only with the dimensions:

* ``enrolled``       - distinct (class_id, user_id)
* ``class_courses``  - distinct (course_id, class_id)
* ``course_activities`` - distinct (course_id, activity_id) seen on rows
  whose activity name is not the placeholder

Batch jobs derive the evidence from the whole log; the incremental sync keeps
it in its stored tables, so a work rejected early is accepted once its
evidence arrives.  Validation never pairs every class with every activity of
a course: it first reduces the works to their distinct (class, activity)
pairs and checks those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_not_value
from .clean import ACTIVITY_NAME_PLACEHOLDER
from .names import extract_enrollment

# Reasons a work fails validation, in the order the checks run.
REASONS = ["unknown_class", "not_enrolled", "activity_not_in_course"]


@dataclass
class Evidence:
    enrolled: DataFrame
    class_courses: DataFrame
    course_activities: DataFrame


def evidence_from_log(log: DataFrame) -> Evidence:
    """Evidence tables derived from a visit log (visits of any duration)."""
    return Evidence(
        enrolled=extract_enrollment(log),
        class_courses=log.select("course_id", "class_id").distinct(),
        course_activities=log.filter(is_not_value("activity_name", ACTIVITY_NAME_PLACEHOLDER))
        .select("course_id", "activity_id").distinct(),
    )


def evidence_ids(log: DataFrame) -> DataFrame:
    """The log's evidence in one scan: (course_id, class_id, activity_id, named_activity) and (class_id, user_id).

    Both kinds of rows stand in one table; user_id is NULL in the first kind only.
    """
    return (log.groupingSets([["course_id", "class_id", "activity_id"], ["class_id", "user_id"]],
                             "course_id", "class_id", "activity_id", "user_id")
            .agg(F.max(is_not_value("activity_name", ACTIVITY_NAME_PLACEHOLDER)).alias("named_activity")))


def evidence_from_digest(digest: DataFrame, enrolled: DataFrame) -> Evidence:
    """Evidence from a log digest (see :func:`~learnlytics.operators.names.log_digest`) and enrolment."""
    return Evidence(
        enrolled=enrolled.select("class_id", "user_id"),
        class_courses=digest.select("course_id", "class_id").distinct(),
        course_activities=digest.filter(F.col("named_activity")).select("course_id", "activity_id").distinct(),
    )


def check_submissions(works: DataFrame, evidence: Evidence) -> DataFrame:
    """Every works row with ``reason``: NULL when valid, else the first failed check.

    Checks in order: the class is known, the user is enrolled in it, the
    activity belongs to one of the class's courses.
    """
    known_classes = evidence.class_courses.select("class_id").distinct().withColumn("_class_ok", F.lit(True))
    enrolled = evidence.enrolled.select("class_id", "user_id").distinct().withColumn("_enrolled", F.lit(True))
    pairs = works.select("class_id", "activity_id").distinct()
    pairs_ok = (pairs.join(evidence.class_courses.select("course_id", "class_id"), "class_id")
                .join(evidence.course_activities.select("course_id", "activity_id"),
                      ["course_id", "activity_id"], "left_semi")
                .select("class_id", "activity_id").distinct().withColumn("_activity_ok", F.lit(True)))
    checked = (works.join(known_classes, "class_id", "left")
               .join(enrolled, ["class_id", "user_id"], "left")
               .join(pairs_ok, ["class_id", "activity_id"], "left"))
    unknown_class, not_enrolled, activity_not_in_course = REASONS
    reason = (F.when(F.col("_class_ok").isNull(), unknown_class)
              .when(F.col("_enrolled").isNull(), not_enrolled)
              .when(F.col("_activity_ok").isNull(), activity_not_in_course))
    return checked.select(*works.columns, reason.alias("reason"))


def valid_submissions(works: DataFrame, evidence: Evidence) -> DataFrame:
    """Works rows that pass every check, columns unchanged.

    Two semi joins: no column of the evidence is carried, and Spark may
    broadcast whichever evidence table turns out small at run time.
    """
    pairs = works.select("class_id", "activity_id").distinct()
    pairs_ok = (pairs.join(evidence.class_courses.select("course_id", "class_id"), "class_id")
                .join(evidence.course_activities.select("course_id", "activity_id"),
                      ["course_id", "activity_id"], "left_semi")
                .select("class_id", "activity_id"))
    return (works.join(evidence.enrolled.select("class_id", "user_id"), ["class_id", "user_id"], "left_semi")
            .join(pairs_ok, ["class_id", "activity_id"], "left_semi")
            .select(*works.columns))


def rejected_submissions(works: DataFrame, evidence: Evidence) -> DataFrame:
    """Works rows that fail a check, columns unchanged plus the first ``reason``."""
    return check_submissions(works, evidence).filter(F.col("reason").isNotNull())
