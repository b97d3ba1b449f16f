"""Incremental sync of the platform exports into the six stored tables.

Each step is a keyed merge of a stored table with one candidate row per key
(see :mod:`learnlytics.operators.merge`):

=============  =====================================  ========================
table          candidates                             overwritten columns
=============  =====================================  ========================
users          latest export row per user with name   six user attributes
courses        latest real course name per course     course_name
activities     latest real name and type              activity_name, type
classes        latest course and name per class       course_id, class_name
enrollment     distinct (class, user) of the log      none (insert only)
student_works  latest valid submission per work key   attachment, submit_time
=============  =====================================  ========================

:func:`sync_all` takes the course, activity and class candidates and the
validation evidence from one digest of the log (one row per course, class
and activity), so the log is read twice per run: for the digest and for the
enrolment pairs.  A run writes every new table to its own output folder and
never replaces a table it reads.  Per-action counts are gathered with ``observe`` while the
table is written, so each merge is computed exactly once.  Works are
validated against the enrolment, classes and activities as updated by the
same run; invalid works are written to a quarantine table with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.clean import USER_ATTRIBUTES, WORK_KEY, latest_user_rows, normalize_users, normalize_works
from ..operators.merge import upsert_rows
from ..operators.names import (
    activity_names_from_digest,
    class_names_from_digest,
    course_names_from_digest,
    extract_enrollment,
    latest_activity_names,
    latest_class_names,
    latest_course_names,
    log_digest,
)
from ..operators.validation import Evidence, check_submissions, evidence_from_digest
from ..session import checkpoint_root, new_work_dir
from ..sources.keyed_store import KeyedStore
from ..sources.tables import write_new_table

STORED_TABLES = ["users", "courses", "activities", "classes", "enrollment", "student_works"]
REPORTED_ACTIONS = ["inserted", "updated", "unchanged"]
WORK_VALUES = ["attachment", "submit_time"]


@dataclass
class SyncResult:
    """A written table, its per-action row counts and, for works, the rejects."""

    table: DataFrame
    counts: dict[str, int]
    rejected: DataFrame | None = None


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty stored table with its declared schema (a first run's store)."""
    return spark.createDataFrame([], schemas.TABLES[name])


# --- merges: new table plus an ``action`` column, nothing written -----------------

def users_merge(export: DataFrame, users: DataFrame) -> DataFrame:
    """New users table: insert new accounts, overwrite changed ones, keep the rest."""
    candidates = latest_user_rows(normalize_users(export))
    return upsert_rows(users.select(*schemas.USERS.fieldNames()), candidates, ["user_id"], USER_ATTRIBUTES)


def courses_merge(log: DataFrame, courses: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """New courses table: each course with a real name takes its latest one."""
    candidates = latest_course_names(log) if candidates is None else candidates
    return upsert_rows(courses.select(*schemas.COURSES.fieldNames()), candidates, ["course_id"], ["course_name"])


def activities_merge(log: DataFrame, activities: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """New activities table: latest real name and type per (course, activity)."""
    candidates = latest_activity_names(log) if candidates is None else candidates
    return upsert_rows(activities.select(*schemas.ACTIVITIES.fieldNames()), candidates,
                       ["course_id", "activity_id"], ["activity_name", "activity_type"])


def classes_merge(log: DataFrame, classes: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """New classes table: latest course and name per class."""
    candidates = latest_class_names(log) if candidates is None else candidates
    return upsert_rows(classes.select(*schemas.CLASSES.fieldNames()), candidates,
                       ["class_id"], ["course_id", "class_name"])


def enrollment_merge(log: DataFrame, enrollment: DataFrame) -> DataFrame:
    """New enrolment table: every stored pair plus every pair of the log."""
    return upsert_rows(enrollment.select(*schemas.ENROLLMENT.fieldNames()), extract_enrollment(log),
                       ["class_id", "user_id"], [])


def new_enrollment_pairs(log: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Pairs of the log that the enrolment table does not hold yet."""
    return extract_enrollment(log).join(enrollment.select("class_id", "user_id"), ["class_id", "user_id"], "left_anti")


def works_candidates(export: DataFrame, evidence: Evidence) -> DataFrame:
    """Latest export row per work key with ``reason`` (NULL when valid)."""
    return check_submissions(normalize_works(export), evidence)


def works_merge(valid: DataFrame, works: DataFrame) -> DataFrame:
    """New student works: valid candidates set attachment and submit time; nothing else changes."""
    return upsert_rows(works.select(*schemas.STUDENT_WORKS.fieldNames()),
                       valid.select(*WORK_KEY, *WORK_VALUES), WORK_KEY, WORK_VALUES)


# --- writing ---------------------------------------------------------------------

def write_merge(merged: DataFrame, location: str, name: str) -> SyncResult:
    """Write a merge's table to ``location`` and count its actions in the same pass."""
    observation = Observation(f"sync_{name}")
    action = F.col("action")
    observed = merged.observe(observation, *[F.count_if(action == F.lit(a)).alias(a) for a in REPORTED_ACTIONS])
    table = write_new_table(observed.drop("action"), location, schemas.TABLES[name])
    return SyncResult(table, {a: int(observation.get.get(a, 0)) for a in REPORTED_ACTIONS})


def sync_users(export: DataFrame, users: DataFrame, location: str) -> SyncResult:
    return write_merge(users_merge(export, users), location, "users")


def sync_courses(log: DataFrame, courses: DataFrame, location: str,
                 candidates: DataFrame | None = None) -> SyncResult:
    return write_merge(courses_merge(log, courses, candidates), location, "courses")


def sync_activities(log: DataFrame, activities: DataFrame, location: str,
                    candidates: DataFrame | None = None) -> SyncResult:
    return write_merge(activities_merge(log, activities, candidates), location, "activities")


def sync_classes(log: DataFrame, classes: DataFrame, location: str,
                 candidates: DataFrame | None = None) -> SyncResult:
    return write_merge(classes_merge(log, classes, candidates), location, "classes")


def sync_enrollment(log: DataFrame, enrollment: DataFrame, location: str) -> SyncResult:
    return write_merge(enrollment_merge(log, enrollment), location, "enrollment")


def sync_works(export: DataFrame, works: DataFrame, evidence: Evidence, location: str,
               quarantine: str) -> SyncResult:
    """Merge valid submissions; write invalid candidates (one per key) with their reason.

    The checked candidates are written once to the quarantine folder's
    sibling and read back, so validation runs once for both outputs.
    """
    checked = write_new_table(works_candidates(export, evidence), f"{quarantine}_checked")
    rejected = write_new_table(checked.filter(F.col("reason").isNotNull()), quarantine)
    result = write_merge(works_merge(checked.filter(F.col("reason").isNull()), works), location, "student_works")
    result.rejected = rejected
    result.counts["rejected"] = rejected.count()
    return result


@dataclass
class Candidates:
    """What a set of exports says, whatever is stored: a few rows per key instead of all visits and submissions."""

    users: DataFrame
    digest: DataFrame
    enrollment: DataFrame
    works: DataFrame


@dataclass
class Exports:
    users_export: DataFrame
    access_log: DataFrame
    works_export: DataFrame

    @cached_property
    def candidates(self) -> Candidates:
        """The exports' candidates, written when first asked for: syncing the same exports again reads these alone."""
        kept = lambda rows, name: write_new_table(rows, new_work_dir(rows.sparkSession, name))
        return Candidates(kept(latest_user_rows(normalize_users(self.users_export)), "latest_users"),
                          kept(log_digest(self.access_log), "log_digest"), kept(extract_enrollment(self.access_log), "log_enrollment"),
                          kept(normalize_works(self.works_export), "latest_works"))


@dataclass
class Store:
    users: DataFrame
    courses: DataFrame
    activities: DataFrame
    classes: DataFrame
    enrollment: DataFrame
    student_works: DataFrame

    @classmethod
    def first_run(cls, users: DataFrame, student_works: DataFrame) -> "Store":
        """Stored users and works; the tables derived from the log start empty."""
        spark = users.sparkSession
        return cls(users=users, student_works=student_works, **{
            n: empty_table(spark, n) for n in ["courses", "activities", "classes", "enrollment"]})

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Store":
        """The stored tables a previous run wrote below ``root``."""
        return cls(**{n: spark.read.schema(schemas.TABLES[n]).parquet(f"{root}/{n}") for n in STORED_TABLES})


def updated_evidence(digest: DataFrame, enrollment: DataFrame, classes: DataFrame,
                     activities: DataFrame) -> Evidence:
    """Evidence from the updated dimension tables, together with what the log (digest) shows."""
    from_log = evidence_from_digest(digest, enrollment)
    return Evidence(
        enrolled=enrollment.select("class_id", "user_id"),
        class_courses=from_log.class_courses.unionByName(classes.select("course_id", "class_id")).distinct(),
        course_activities=from_log.course_activities.unionByName(
            activities.select("course_id", "activity_id")).distinct(),
    )


def sync_all(exports: Exports, store: Store, out_dir: str) -> tuple[dict[str, SyncResult], DataFrame]:
    """Run the six steps in order into ``out_dir``; return results and the counts table.

    The counts table has one row per stored table and action (inserted,
    updated, unchanged) plus ``(student_works, rejected)``.

    The log is scanned twice: once into its digest (one row per course,
    class and activity, checkpointed), which yields the course, activity
    and class candidates and the validation evidence, and once for the
    enrolment pairs.
    """
    spark = exports.access_log.sparkSession
    log = exports.access_log
    checkpoint_root(spark)
    digest = log_digest(log).checkpoint()
    results = {
        "users": sync_users(exports.users_export, store.users, f"{out_dir}/users"),
        "courses": sync_courses(log, store.courses, f"{out_dir}/courses", course_names_from_digest(digest)),
        "activities": sync_activities(log, store.activities, f"{out_dir}/activities",
                                      activity_names_from_digest(digest)),
        "classes": sync_classes(log, store.classes, f"{out_dir}/classes", class_names_from_digest(digest)),
        "enrollment": sync_enrollment(log, store.enrollment, f"{out_dir}/enrollment"),
    }
    evidence = updated_evidence(digest, results["enrollment"].table, results["classes"].table,
                                results["activities"].table)
    results["student_works"] = sync_works(exports.works_export, store.student_works, evidence,
                                          f"{out_dir}/student_works", f"{out_dir}/rejected_works")
    rows = [(name, action, int(results[name].counts[action]))
            for name in STORED_TABLES for action in REPORTED_ACTIONS]
    rows.append(("student_works", "rejected", int(results["student_works"].counts["rejected"])))
    counts = spark.createDataFrame(rows, "table_name string, action string, rows bigint")
    return results, counts


#: The stored tables with their keys, as :class:`~learnlytics.sources.keyed_store.KeyedStore` keeps them.
KEPT_TABLES = {name: (schemas.TABLES[name], keys) for name, keys in (
    ("users", ["user_id"]), ("courses", ["course_id"]), ("activities", ["course_id", "activity_id"]), ("classes", ["class_id"]),
    ("enrollment", ["class_id", "user_id"]), ("student_works", WORK_KEY))}


def keep_store(store: Store, root: str, **options) -> KeyedStore:
    """A new kept store below ``root`` with the tables of ``store``, copies of a row once."""
    kept = KeyedStore(store.users.sparkSession, root, KEPT_TABLES, **options)
    for name in STORED_TABLES:
        kept.load(name, getattr(store, name).distinct())
    kept.commit()
    return kept


def sync_into(exports: Exports, kept: KeyedStore, quarantine: str) -> dict[tuple[str, str], int]:
    """Run the whole sync on a kept store, as one run that writes only new and changed rows; :func:`sync_all`'s counts.

    Rejected works are written to ``quarantine`` with their reason.
    """
    found = exports.candidates
    digest = found.digest
    counts = {
        "users": kept.merge("users", found.users, USER_ATTRIBUTES),
        "courses": kept.merge("courses", course_names_from_digest(digest), ["course_name"]),
        "activities": kept.merge("activities", activity_names_from_digest(digest), ["activity_name", "activity_type"]),
        "classes": kept.merge("classes", class_names_from_digest(digest), ["course_id", "class_name"]),
        "enrollment": kept.merge("enrollment", found.enrollment, []),
    }
    evidence = updated_evidence(digest, kept.read("enrollment"), kept.read("classes"), kept.read("activities"))
    checked = write_new_table(check_submissions(found.works, evidence), new_work_dir(kept.spark, "checked_works"))
    rejected = write_new_table(checked.filter(F.col("reason").isNotNull()), quarantine)
    counts["student_works"] = kept.merge("student_works", checked.filter(F.col("reason").isNull()), WORK_VALUES)
    kept.commit()
    reported = {(name, action): counts[name][action] for name in STORED_TABLES for action in REPORTED_ACTIONS}
    return reported | {("student_works", "rejected"): rejected.count()}


def repeated_sync(runs: list[Exports], store: Store, out_dir: str) -> tuple[KeyedStore, DataFrame]:
    """Sync each of ``runs`` into one kept store below ``out_dir``; the store, and :func:`sync_all`'s counts with the ``run``."""
    kept = keep_store(store, f"{out_dir}/store")
    rows = [(number, *action, count) for number, exports in enumerate(runs, start=1)
            for action, count in sync_into(exports, kept, f"{out_dir}/rejected_works/run={number}").items()]
    return kept, kept.spark.createDataFrame(rows, "run int, table_name string, action string, rows bigint")


def change_feed(kept: KeyedStore, versions: dict[int, int]) -> DataFrame:
    """Every stored row that a run inserted or updated, by its key, with the columns that got another value.

    ``versions`` has the store's number of each run that is wanted, by the number that it is shown under.
    """
    ids = ["course_id", "class_id", "user_id", "activity_id"]
    feeds = []
    for run, version in versions.items():
        for name, (schema, keys) in kept.tables.items():
            differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("old")[c]), c) for c in sorted(schema.fieldNames())]))
            feeds.append(kept.changes(name, run=version).select(
                F.lit(run).alias("run"), F.lit(name).alias("table_name"),
                *[(F.col(c) if c in keys else F.lit(None).cast("long")).alias(c) for c in ids], "action",
                F.when(F.col("action") == "updated", differing).otherwise(F.array().cast("array<string>")).alias("changed_columns")))
    return reduce(DataFrame.unionByName, feeds)
