"""The whole sync over export files as they arrive.

The three exports (user accounts, visit log, submitted works) are read as
file streams with declared schemas and unioned into one stream of tagged
rows, so a single checkpoint tracks the progress of all three and every
micro-batch sees the files that arrived together.  Each batch runs the six
sync steps in order and writes only the rows that it inserts, updates or
removes (see :class:`~learnlytics.sources.keyed_store.KeyedStore`).

To end with the same tables as one batch run over the whole exports, the
stored tables keep what ordering needs:

* users carry the ``source_row`` of the export row that set them, so only a
  later export row replaces them;
* courses, activities and classes carry ``name_ms``, the time of the visit
  whose name won, so a late file never undoes a later rename;
* the latest export row of every work key is kept in ``work_candidates``, and
  those that lack evidence wait in ``waiting_works``: they are validated again
  in every batch, so a work rejected before its class, enrolment or activity
  arrived is accepted once it has;
* enrolment and the validation evidence (class-course and course-activity
  pairs seen in the log) only grow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from .. import schemas
from ..operators.clean import USER_ATTRIBUTES, WORK_KEY, latest_user_rows, normalize_users, normalize_works
from ..operators.names import (
    activity_names_from_digest,
    class_names_from_digest,
    course_names_from_digest,
    extract_enrollment,
    log_digest,
)
from ..operators.validation import Evidence, check_submissions, evidence_from_digest
from ..plans.sync import STORED_TABLES, WORK_VALUES
from ..session import new_work_dir
from ..sources.keyed_store import BUCKETS, KeyedStore
from ..sources.tables import write_new_table
from .queries import file_stream, run_available, with_column

EXPORTS = {"users_export": schemas.USERS_EXPORT, "access_log": schemas.ACCESS_LOG,
           "works_export": schemas.WORKS_EXPORT}

#: Every stored table with its keys.
STATE = {
    "users": (with_column(schemas.USERS, "source_row"), ["user_id"]),
    "courses": (with_column(schemas.COURSES, "name_ms"), ["course_id"]),
    "activities": (with_column(schemas.ACTIVITIES, "name_ms"), ["course_id", "activity_id"]),
    "classes": (with_column(schemas.CLASSES, "name_ms"), ["class_id"]),
    "enrollment": (schemas.ENROLLMENT, ["class_id", "user_id"]),
    "student_works": (schemas.STUDENT_WORKS, WORK_KEY),
    "class_courses": (StructType([StructField("course_id", LongType()), StructField("class_id", LongType())]), ["course_id", "class_id"]),
    "course_activities": (StructType([StructField("course_id", LongType()), StructField("activity_id", LongType())]),
                          ["course_id", "activity_id"]),
    "work_candidates": (with_column(schemas.WORKS_EXPORT, "timed", BooleanType()), WORK_KEY),
    "waiting_works": (with_column(schemas.WORKS_EXPORT, "reason", StringType()), WORK_KEY),
}


def tagged_exports(spark: SparkSession, landing: dict[str, str], files_per_batch: int | None = None) -> DataFrame:
    """One stream of all three exports: every column of each, plus ``export``."""
    columns: dict[str, object] = {}
    for schema in EXPORTS.values():
        for f in schema.fields:
            columns.setdefault(f.name, f.dataType)
    streams = []
    for name, schema in EXPORTS.items():
        stream = file_stream(spark, landing[name], schema, files_per_batch=files_per_batch)
        present = set(schema.fieldNames())
        streams.append(stream.select(
            F.lit(name).alias("export"),
            *[F.col(c) if c in present else F.lit(None).cast(t).alias(c) for c, t in columns.items()]))
    union = streams[0]
    for other in streams[1:]:
        union = union.unionByName(other)
    return union


def _part(batch: DataFrame, export: str) -> DataFrame:
    return batch.filter(F.col("export") == F.lit(export)).select(*EXPORTS[export].fieldNames())


def sync_batch(store: KeyedStore, batch: DataFrame, batch_id: int) -> None:
    """Apply one batch of export rows to the stored tables; a batch that comes again changes nothing."""
    if batch_id <= store.batch:
        return
    users_rows, log, works_rows = (_part(batch, e) for e in EXPORTS)
    merge = store.merge
    merge("users", latest_user_rows(normalize_users(users_rows)), [*USER_ATTRIBUTES, "source_row"], ["source_row"])
    # The batch's log rows are read once into their digest (one row per course, class and activity), and once for enrolment.
    digest = write_new_table(log_digest(log), new_work_dir(store.spark, "log_digest"))
    merge("courses", course_names_from_digest(digest, with_order=True), ["course_name", "name_ms"], ["name_ms", "course_name"])
    merge("activities", activity_names_from_digest(digest, with_order=True), ["activity_name", "activity_type", "name_ms"],
          ["name_ms", "activity_name", "activity_type"])
    merge("classes", class_names_from_digest(digest, with_order=True), ["course_id", "class_name", "name_ms"],
          ["name_ms", "class_name", "course_id"])
    seen = evidence_from_digest(digest, extract_enrollment(log))
    for name, pairs in (("enrollment", seen.enrolled), ("class_courses", seen.class_courses), ("course_activities", seen.course_activities)):
        merge(name, pairs, [])

    latest = normalize_works(works_rows).withColumn("timed", F.col("submit_time").isNotNull())
    merge("work_candidates", latest, ["source_row", *WORK_VALUES, "timed"], ["timed", "submit_time", "source_row"])
    columns = schemas.WORKS_EXPORT.fieldNames()
    fresh = store.changes("work_candidates", run=store.version + 1).select(*columns)
    waiting = store.read("waiting_works").select(*columns).join(fresh.select(*WORK_KEY), WORK_KEY, "left_anti")
    evidence = Evidence(*(store.read(name) for name in ("enrollment", "class_courses", "course_activities")))
    checked = write_new_table(check_submissions(fresh.unionByName(waiting), evidence), new_work_dir(store.spark, "work_checks"))
    merge("student_works", checked.filter(F.col("reason").isNull()), WORK_VALUES)
    merge("waiting_works", checked, ["source_row", *WORK_VALUES, "reason"], gone=F.col("reason").isNull())
    store.commit(batch_id)


def incremental_sync(spark: SparkSession, landing: dict[str, str], store_root: str, checkpoint: str,
                     users: DataFrame, student_works: DataFrame, files_per_batch: int | None = None, buckets: int = BUCKETS) -> KeyedStore:
    """Process every export file that has arrived, then stop; run again when more arrive.

    ``users`` and ``student_works`` are the stored tables before the first
    batch; courses, activities, classes and enrolment start empty.
    """
    store = KeyedStore(spark, store_root, STATE, buckets)
    if store.version < 0:
        store.load("users", users.withColumn("source_row", F.lit(None).cast("long")))
        store.load("student_works", student_works)
        store.commit()
    run_available(tagged_exports(spark, landing, files_per_batch),
                  lambda batch, batch_id: sync_batch(store, batch, batch_id), checkpoint)
    return store


def stored_tables(store: KeyedStore) -> dict[str, DataFrame]:
    """The six stored tables as last committed, with their declared columns."""
    return {name: store.read(name).select(*schemas.TABLES[name].fieldNames()) for name in STORED_TABLES}


def rejected_works(store: KeyedStore) -> DataFrame:
    """Works still waiting for their evidence, with the reason they fail."""
    return store.read("waiting_works")


def table_counts(store: KeyedStore) -> DataFrame:
    """One row per stored table with its row count."""
    frames = [frame.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, frame in stored_tables(store).items()]
    return reduce(DataFrame.unionByName, frames)
