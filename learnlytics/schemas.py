"""Declared schemas of every table the package reads or writes.

Ids and counts are 64-bit integers; wall-clock times carry no zone
(``timestamp_ntz``); ``enter_ms`` is epoch milliseconds in UTC; phone, ssid
and registration time stay text so that leading zeros and formats survive.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, S, T, I = LongType(), StringType(), TimestampNTZType(), IntegerType()

# Raw exports and teacher files.
ACCESS_LOG = _schema(
    ("source_row", L), ("user_id", L), ("course_id", L), ("course_name", S),
    ("class_id", L), ("class_name", S), ("activity_id", L), ("activity_name", S),
    ("activity_type", S), ("enter_ms", L), ("duration_s", L))
WORKS_EXPORT = _schema(
    ("source_row", L), ("user_id", L), ("class_id", L), ("activity_id", L),
    ("attachment", S), ("submit_time", T))
USERS_EXPORT = _schema(
    ("source_row", L), ("user_id", L), ("user_name", S), ("phone", S), ("ssid", S),
    ("real_name", S), ("email", S), ("registered_at", S))
VIDEO_LENGTHS = _schema(("source_row", L), ("activity_id", L), ("length_s", L))
SYLLABUS = _schema(("source_row", L), ("course_id", L), ("unit", I), ("activity_id", L))
ROSTER = _schema(("source_row", L), ("class_id", L), ("student_no", S), ("name", S))

# Stored tables of the web application.
USERS = _schema(
    ("user_id", L), ("user_name", S), ("phone", S), ("ssid", S), ("real_name", S),
    ("email", S), ("registered_at", S))
COURSES = _schema(("course_id", L), ("course_name", S))
ACTIVITIES = _schema(("course_id", L), ("activity_id", L), ("activity_name", S), ("activity_type", S))
CLASSES = _schema(("course_id", L), ("class_id", L), ("class_name", S))
ENROLLMENT = _schema(("class_id", L), ("user_id", L))
STUDENT_WORKS = _schema(
    ("user_id", L), ("class_id", L), ("activity_id", L), ("attachment", S),
    ("content_text", S), ("submit_time", T), ("self_check", S), ("self_check_time", T))
SOLUTIONS = _schema(("solution_id", L), ("activity_id", L), ("post_text", S))
USER_ROLES = _schema(("user_id", L), ("role_name", S))

# Batches of form input.
SOLUTION_EDITS = _schema(("edit_id", L), ("activity_id", L), ("post_text", S), ("edited_at", T))
SELF_CHECK_ANSWERS = _schema(
    ("answer_id", L), ("user_name", S), ("class_id", L), ("activity_id", L),
    ("self_check", S), ("answered_at", T))

# Badge catalogue: one row per (track, tier).
BADGE_CATALOG = _schema(("track", S), ("tier", I), ("badge", S))

TABLES: dict[str, StructType] = {
    "access_log": ACCESS_LOG,
    "works_export": WORKS_EXPORT,
    "users_export": USERS_EXPORT,
    "video_lengths": VIDEO_LENGTHS,
    "syllabus": SYLLABUS,
    "roster": ROSTER,
    "users": USERS,
    "courses": COURSES,
    "activities": ACTIVITIES,
    "classes": CLASSES,
    "enrollment": ENROLLMENT,
    "student_works": STUDENT_WORKS,
    "solutions": SOLUTIONS,
    "user_roles": USER_ROLES,
    "solution_edits": SOLUTION_EDITS,
    "self_check_answers": SELF_CHECK_ANSWERS,
}

# The learner key: scores and features are kept per course, class and user.
LEARNER = ["course_id", "class_id", "user_id"]
