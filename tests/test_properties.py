"""Properties that hold for every input: idempotent syncs, unique keys, order independence, plan shape."""

from __future__ import annotations

import os
import tempfile

import pytest
from oracle import assert_same_rows, data_root
from pyspark.sql import functions as F

from learnlytics.operators import badges, clean, features, names
from learnlytics.plans import jobs
from learnlytics.plans import sync as batch_sync
from learnlytics.sources.tables import TableFolder

# Key columns of every keyed job: no two result rows may share them.
KEYS = {
    "clean_visits": ["source_row"], "drop_placeholder_names": ["source_row"], "export_window": ["source_row"],
    "normalize_users": ["source_row"], "normalize_works": ["user_id", "class_id", "activity_id"],
    "visit_times": ["source_row"], "latest_course_names": ["course_id"],
    "latest_activity_names": ["course_id", "activity_id"], "extract_classes": ["course_id", "class_id", "class_name"],
    "extract_enrollment": ["class_id", "user_id"], "resolve_user_names": ["user_name"],
    "detect_user_changes": ["source_row"], "valid_submissions": ["source_row"], "rejected_submissions": ["source_row"],
    "learner_features": ["course_id", "class_id", "user_id"], "video_watch_ratio": ["source_row"],
    "video_totals": ["course_id", "class_id", "user_id"], "rewatch_counts": ["course_id", "class_id", "user_id"],
    "high_watch_counts": ["course_id", "class_id", "user_id"], "online_time": ["course_id", "class_id", "user_id"],
    "assignment_effort": ["course_id", "class_id", "user_id"], "discussion_effort": ["course_id", "class_id", "user_id"],
    "duration_summary": ["course_id", "class_id", "user_id", "activity_type"],
    "duration_quartiles_approx": ["course_id", "class_id", "user_id", "activity_type"],
    "learner_scorecard": ["course_id", "class_id", "user_id"],
    "learner_levels": ["course_id", "class_id", "user_id", "track"],
    "score_report_lines": ["course_id", "class_id", "user_id", "track"],
    "level_badges": ["course_id", "class_id", "user_id", "track", "tier"],
    "award_badges": ["course_id", "class_id", "user_id", "track", "tier"],
    "unit_activities": ["course_id", "unit"], "units_passed": ["course_id", "class_id", "user_id", "unit"],
    "unit_pass_rates": ["course_id", "unit"], "class_badge_counts": ["course_id", "class_id", "track", "tier"],
    "submission_rank": ["class_id", "activity_id", "user_id"], "student_completions": ["class_id", "user_id"],
    "activity_completions": ["class_id", "activity_id"], "solution_counts": ["activity_id"],
    "activity_counts": ["course_id"], "self_check_distribution": ["activity_id", "self_check"],
    "weekly_attendance": ["class_id", "user_id", "iso_year", "iso_week"],
    "completion_leaderboard": ["class_id", "user_id"], "completion_standing": ["class_id", "user_id"],
    "completion_density": ["class_id", "grid_i"], "density_peak": ["class_id", "user_id"],
    "class_standing_report": ["class_id", "user_id"], "student_work_report": ["class_id", "user_id", "activity_id"],
    "student_courses": ["user_id", "class_id"], "course_completion_rate": ["user_id", "class_id"],
    "course_catalog": ["course_id"], "course_assignments": ["course_id", "activity_id"],
    "activity_solutions": ["course_id", "activity_id"], "self_check_status": ["user_id", "class_id", "activity_id"],
    "user_admin_flags": ["user_id"], "active_students": ["class_id", "user_id"],
    "inactive_students": ["class_id", "user_id"], "roster_reconciliation": ["class_id", "name"],
    "weekly_active_learners": ["class_id", "iso_year", "iso_week"],
    "activity_funnel": ["class_id", "activity_id"], "video_engagement": ["course_id", "activity_id"], "sync_users": ["user_id"], "sync_courses": ["course_id"], "sync_activities": ["course_id", "activity_id"],
    "sync_classes": ["class_id"], "sync_enrollment": ["class_id", "user_id"],
    "sync_works": ["user_id", "class_id", "activity_id"], "sync_all": ["table_name", "action"],
    "upsert_solutions": ["solution_id"], "record_self_checks": ["user_id", "class_id", "activity_id"],
}
# Plan shapes that must never appear in a job: row-at-a-time Python, Cartesian products,
# and funnelling all rows through a single partition.
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"]


@pytest.mark.parametrize("name", sorted(KEYS))
def test_keys_are_unique_and_plans_are_distributed(spark, name):
    frame = getattr(jobs, name)(spark, os.path.join(data_root(), "odd"))
    key = KEYS[name]
    assert frame.groupBy(*key).count().filter(F.col("count") > 1).count() == 0
    plan = frame._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_a_second_sync_changes_nothing(spark):
    folder = os.path.join(data_root(), "sf0.001")
    t = TableFolder(spark, folder)
    exports = batch_sync.Exports(t.users_export, t.access_log, t.works_export)
    out = tempfile.mkdtemp(prefix="learnlytics-sync-")
    first, counts = batch_sync.sync_all(exports, batch_sync.Store.first_run(t.users, t.student_works), f"{out}/1")
    assert {(r.table_name, r.action) for r in counts.filter("rows > 0").collect()} >= {("courses", "inserted")}
    second, again = batch_sync.sync_all(exports, batch_sync.Store.read(spark, f"{out}/1"), f"{out}/2")
    changed = again.filter(F.col("action").isin("inserted", "updated") & (F.col("rows") > 0)).collect()
    assert changed == []
    for name in batch_sync.STORED_TABLES:
        assert_same_rows([tuple(r) for r in second[name].table.collect()],
                         [tuple(r) for r in first[name].table.collect()])


def test_row_order_and_partitioning_do_not_matter(spark, sf001):
    t = TableFolder(spark, sf001)
    log, lengths, syllabus = t.access_log, t.video_lengths, t.syllabus
    shuffled = log.repartition(7, F.rand(seed=3)).orderBy(F.desc("enter_ms"))
    for build in (names.latest_course_names, names.latest_activity_names, names.latest_class_names,
                  lambda x: features.learner_features(x, lengths),
                  lambda x: badges.award_badges(x, lengths, syllabus),
                  lambda x: clean.normalize_works(t.works_export.repartition(5, F.rand(seed=1)))):
        assert_same_rows([tuple(r) for r in build(shuffled).collect()], [tuple(r) for r in build(log).collect()])


def test_lookup_by_key_list_and_table(spark, sf001):
    t = TableFolder(spark, sf001)
    ids = [r.activity_id for r in t.solutions.select("activity_id").distinct().limit(3).collect()]
    by_list = clean.lookup_by_key(t.solutions, ids, "activity_id")
    by_table = clean.lookup_by_key(t.solutions, t.solutions.filter(F.col("activity_id").isin(ids)), "activity_id")
    assert_same_rows([tuple(r) for r in by_list.collect()], [tuple(r) for r in by_table.collect()])
    assert {r.activity_id for r in by_list.collect()} == set(ids)


@pytest.mark.parametrize("name", ["visit_times", "weekly_attendance", "weekly_active_learners", "submission_rank",
                                  "normalize_works", "export_window", "record_self_checks"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, name):
    utc = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        shifted = [tuple(r) for r in getattr(jobs, name)(spark, sf001).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(shifted, utc)
