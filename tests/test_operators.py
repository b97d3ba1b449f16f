"""Hand-computed cases for the operators' boundaries, on small rows built here."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from learnlytics import schemas
from learnlytics.functions.time import date_to_epoch_ms
from learnlytics.operators import badges, clean, density, features, merge, names, reports, scoring, validation

LOG_COLUMNS = schemas.ACCESS_LOG


def log_rows(spark, rows):
    """Visit-log rows from (activity_id, type, duration) with a fixed learner; extra fields optional."""
    full = []
    for i, row in enumerate(rows):
        activity_id, kind, duration = row[:3]
        enter_ms = row[3] if len(row) > 3 else 1_700_000_000_000 + i
        course_name = row[4] if len(row) > 4 else "Course"
        full.append((i + 1, 7, 1, course_name, 10, "Class A", activity_id, f"Activity {activity_id}", kind,
                     enter_ms, duration))
    return spark.createDataFrame(full, LOG_COLUMNS)


@pytest.fixture(scope="module")
def one_learner(spark):
    # Activities 1 and 2 are videos (600 s and unknown length); unit 0 = {1, 2}, unit 1 = {3, 6}.
    log = log_rows(spark, [
        (1, "video", 5), (1, "video", 300), (1, "video", 301), (2, "video", 1200),
        (3, "assignment", 900), (3, "assignment", 900), (4, "discussion", 1800), (5, "page", 39599),
    ])
    lengths = spark.createDataFrame([(1, 1, 600)], schemas.VIDEO_LENGTHS)
    syllabus = spark.createDataFrame([(1, 1, 0, 1), (2, 1, 0, 2), (3, 1, 1, 3), (4, 1, 1, 6)], schemas.SYLLABUS)
    return log, lengths, syllabus


def test_worked_learner_features(one_learner):
    log, lengths, _ = one_learner
    row = features.learner_features(log, lengths).collect()[0].asDict()
    assert row["online_seconds"] == 45000
    assert (row["video_seconds"], row["video_views"], row["rewatched_videos"], row["high_watch_views"]) == (1801, 3, 1, 1)
    assert (row["assignment_visits"], row["assignment_seconds"]) == (2, 1800)
    assert (row["discussion_visits"], row["discussion_seconds"]) == (1, 1800)


def test_worked_learner_points_levels_and_badges(one_learner):
    log, lengths, syllabus = one_learner
    feats = features.learner_features(log, lengths)
    card = scoring.learner_scorecard(feats).collect()[0].asDict()
    assert (card["persistence_points"], card["engagement_points"], card["problem_solving_points"],
            card["social_points"]) == (25, 6, 9, 7)
    assert (card["persistence_level"], card["engagement_level"], card["problem_solving_level"],
            card["social_level"]) == (2, 0, 0, 2)
    parts = {r.track: list(r.parts) for r in scoring.score_report_lines(feats).collect()}
    assert parts == {"persistence": [25], "engagement": [3, 2, 1], "problem_solving": [6, 3], "social": [1, 6]}
    earned = sorted((r.track, r.tier) for r in badges.award_badges(log, lengths, syllabus).collect())
    assert earned == [("persistence", 1), ("social", 1), ("units", 1)]
    assert badges.award_badges(log, lengths, syllabus, wrap_level_zero=True).count() == 21
    named = badges.award_badges(log, lengths, syllabus, catalog=badges.badge_catalog(log.sparkSession)).collect()
    assert sorted(r.badge for r in named) == ["Persistence I", "Social I", "Unit 0 complete"]


def test_level_badge_counts(spark):
    levels = spark.createDataFrame(
        [(1, 1, u, "social", 0, level) for u, level in enumerate([0, 1, 2, 11, 12])],
        "course_id long, class_id long, user_id long, track string, points long, level long")
    counts = {r.user_id: r.n for r in badges.level_badges(levels).groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    assert [counts.get(u, 0) for u in range(5)] == [0, 0, 1, 10, 10]
    wrapped = {r.user_id: r.n for r in badges.level_badges(levels, wrap_level_zero=True)
               .groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    assert wrapped[0] == 9


def test_levels_round_half_to_even(spark):
    frame = spark.createDataFrame([(25,), (35,), (15,)], "p long")
    got = [r.level for r in frame.select(scoring.level_of(F.col("p"), 10).alias("level")).orderBy("p").collect()]
    assert got == [2, 2, 4]


def test_assignment_time_is_an_exact_sum(spark):
    # 21 visits totalling 1800 s: a mean-based total would lose the third point.
    durations = [86] * 20 + [80]
    log = log_rows(spark, [(3, "assignment", d) for d in durations] + [(1, "video", 60)])
    feats = features.learner_features(log, spark.createDataFrame([], schemas.VIDEO_LENGTHS))
    row = scoring.problem_solving_points(feats).collect()[0]
    assert (row.time_part, row.submit_part) == (3, 63)


def test_standing_examples(spark):
    completions = spark.createDataFrame([(1, 1, 1), (1, 2, 9), (1, 3, 5)], "class_id long, user_id long, completed long")
    got = {r.user_id: r.top_percent for r in reports.class_positions(completions).collect()}
    assert got == {1: 50, 2: 0, 3: 25}
    seven = spark.createDataFrame([(1, u, 10 - u) for u in range(7)], "class_id long, user_id long, completed long")
    second = [r for r in reports.class_positions(seven).collect() if r.position == 1][0]
    assert second.top_percent == 12


def test_standing_of_enrolled_students_without_works(spark):
    completions = spark.createDataFrame([(1, 1, 3)], "class_id long, user_id long, completed long")
    enrolled = spark.createDataFrame([(1, 1), (1, 2), (2, 5)], schemas.ENROLLMENT)
    rows = {(r.class_id, r.user_id): r for r in reports.completion_standing(completions, enrolled).collect()}
    assert rows[(1, 1)].top_percent == 0 and rows[(1, 2)].top_percent is None
    assert rows[(1, 2)].students == 1 and rows[(2, 5)].students == 0


def test_completion_rate_rounds_half_up(spark):
    courses = spark.createDataFrame([(1, 10, 100, "t", 8), (2, 10, 100, "t", None)],
                                    "user_id long, class_id long, course_id long, title string, activity_count long")
    completions = spark.createDataFrame([(10, 1, 1), (10, 2, 3)], "class_id long, user_id long, completed long")
    got = {r.user_id: r.completion_rate for r in reports.course_completion_rate(courses, completions).collect()}
    assert got == {1: 13, 2: None}


def test_duration_summary_example(spark):
    log = log_rows(spark, [(1, "video", d) for d in (6, 10, 20, 100)] + [(2, "page", 50)])
    rows = {r.activity_type: r for r in features.duration_summary(clean.clean_visits(log)).collect()}
    video = rows["video"]
    assert (video.q1_s, video.median_s, video.q3_s, video.mean_s) == (9.0, 15.0, 40.0, 34.0)
    assert math.isclose(video.stddev_s, 44.392192, abs_tol=1e-6)
    assert rows["page"].stddev_s is None


def test_approximate_quartiles_are_observed_durations_near_the_rank(spark, sf001):
    from learnlytics.plans import jobs

    approx = jobs.duration_quartiles_approx(spark, sf001)
    visits = jobs.clean_visits(spark, sf001)
    key = [*schemas.LEARNER, "activity_type"]
    ranked = visits.select(*key, "duration_s").groupBy(*key).agg(F.sort_array(F.collect_list("duration_s")).alias("d"))
    for row in approx.join(ranked, key).collect():
        n = len(row.d)
        assert n == row.visits
        for p, value in ((0.25, row.q1_s), (0.5, row.median_s), (0.75, row.q3_s)):
            ranks = [i + 1 for i, v in enumerate(row.d) if v == value]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_iso_weeks(spark):
    works = spark.createDataFrame(
        [(1, 1, 1, None, None, datetime(2021, 3, 30, 12), None, None),
         (1, 1, 2, None, None, datetime(2021, 1, 1, 12), None, None),
         (1, 1, 3, None, None, None, None, None)], schemas.STUDENT_WORKS)
    got = sorted((r.iso_year, r.iso_week) for r in reports.weekly_attendance(works).collect())
    assert got == [(2020, 53), (2021, 13)]


def test_export_window_bounds(spark):
    assert date_to_epoch_ms("2021-1-1") == 1609459200000
    lo = date_to_epoch_ms("2021-1-1")
    log = log_rows(spark, [(1, "video", 10, lo - 1), (1, "video", 10, lo), (1, "video", 10, lo + 86_400_000)])
    kept = [r.enter_ms for r in clean.export_window(log, "2021-1-1", "2021-01-02").collect()]
    assert kept == [lo]
    assert clean.export_window(log, "2021-1-1", None).count() == 3


def test_visit_times_in_a_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        log = log_rows(spark, [(1, "video", 10, 1617118219999)])
        row = features.visit_times(log, "Asia/Shanghai").collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.enter_local == "2021-03-30T23:30:19"
    assert row.leave_ms == 1617118229999 and row.leave_local == "2021-03-30T23:30:29"


def test_latest_course_name_ignores_placeholder(spark):
    log = log_rows(spark, [(1, "video", 10, 1, "A"), (1, "video", 10, 2, "B"), (1, "video", 10, 3, "undefined"),
                           (1, "video", 10, 4, None)])
    assert [r.course_name for r in names.latest_course_names(log).collect()] == ["B"]


def test_detect_changes_null_equals_null(spark):
    users = spark.createDataFrame([(1, "a", None, "s", "r", "e", "t")], schemas.USERS)
    cols = ["user_id", "user_name", "phone", "ssid", "real_name", "email", "registered_at"]
    assert merge.detect_changes(users, users, cols).count() == 0


def test_upsert_can_set_null_and_keeps_other_columns(spark):
    store = spark.createDataFrame([(1, 1, 1, "old", "text", datetime(2024, 1, 1), "same", datetime(2024, 1, 2))],
                                  schemas.STUDENT_WORKS)
    new = spark.createDataFrame([(1, 1, 1, None, datetime(2024, 2, 1)), (2, 1, 1, "f", None)],
                                "user_id long, class_id long, activity_id long, attachment string, submit_time timestamp_ntz")
    rows = {r.user_id: r for r in merge.upsert_rows(store, new, ["user_id", "class_id", "activity_id"],
                                                    ["attachment", "submit_time"]).collect()}
    assert rows[1].attachment is None and rows[1].self_check == "same" and rows[1].action == "updated"
    assert rows[2].action == "inserted" and rows[2].content_text is None


def test_validation_reasons(spark):
    log = spark.createDataFrame([
        (1, 7, 1, "C", 10, "K", 100, "A", "assignment", 1, 30),
        (2, 8, 2, "D", 20, "L", 200, "[object Object]", "assignment", 1, 30),
    ], schemas.ACCESS_LOG)
    works = spark.createDataFrame([
        (1, 7, 10, 100, "ok", None), (2, 8, 10, 100, "not enrolled", None), (3, 7, 10, 200, "other course", None),
        (4, 7, 99, 100, "no class", None), (5, 8, 20, 200, "placeholder only", None),
    ], schemas.WORKS_EXPORT)
    ev = validation.evidence_from_log(log)
    got = {r.source_row: r.reason for r in validation.check_submissions(works, ev).collect()}
    assert got == {1: None, 2: "not_enrolled", 3: "activity_not_in_course", 4: "unknown_class",
                   5: "activity_not_in_course"}
    assert [r.source_row for r in validation.valid_submissions(works, ev).collect()] == [1]


def test_self_check_distribution_skips_blank_and_null(spark):
    works = spark.createDataFrame([(1, 1, 5, None, None, None, a, None) for a in ("none", "", None, "  ")],
                                  schemas.STUDENT_WORKS)
    assert [(r.self_check, r.answers) for r in reports.self_check_distribution(works).collect()] == [("none", 1)]


def test_density_needs_spread_and_integrates_to_one(spark):
    same = spark.createDataFrame([(1, u, 4) for u in range(5)], "class_id long, user_id long, completed long")
    assert density.completion_density(same).count() == 0
    spread = spark.createDataFrame([(1, u, c) for u, c in enumerate([1, 2, 2, 3, 7, 9])],
                                   "class_id long, user_id long, completed long")
    rows = sorted(density.completion_density(spread).collect(), key=lambda r: r.grid_i)
    assert len(rows) == 200
    step = rows[1].x - rows[0].x
    assert abs(sum(r.density for r in rows) * step - 1.0) < 0.02
    peak = density.density_peaks(density.completion_density(spread)).collect()[0]
    assert peak.peak_density == max(r.density for r in rows)


def test_units_need_every_activity(spark, one_learner):
    log, _, syllabus = one_learner
    passed = badges.units_passed(clean.clean_visits(log), syllabus).collect()
    assert [(r.unit,) for r in passed] == [(0,)]
    high = spark.createDataFrame([(1, 1, 12, 1)], schemas.SYLLABUS)
    assert badges.unit_badges(badges.units_passed(clean.clean_visits(log), high)).count() == 0


def test_one_large_group_of_ties_ranks_over_many_partitions(spark):
    # Most rows are one class, and most of its students completed equally many works.
    rows = [(1, u, 3 if u % 10 else u % 7) for u in range(40_000)] + [(2, u, u % 3) for u in range(5)] + [(None, 1, 1)]
    completions = spark.createDataFrame(rows, "class_id long, user_id long, completed long")
    got = {(r.class_id, r.user_id): (r.position, r.students) for r in reports.class_positions(completions).collect()}
    want = {}
    for group in (1, 2, None):
        members = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[2], r[1]))
        want |= {(group, user): (at, len(members)) for at, (_, user, _) in enumerate(members)}
    assert got == want


def test_submissions_without_a_time_rank_first(spark):
    works = spark.createDataFrame(
        [(u, 1, 5, None, None, None if u % 50 == 0 else datetime(2024, 1, 1 + u % 20), None, None)
         for u in range(300)], schemas.STUDENT_WORKS)
    got = {r.user_id: r.submit_rank for r in reports.submission_rank(works).collect()}
    order = sorted(range(300), key=lambda u: (u % 50 != 0, u % 20 if u % 50 else 0, u))
    assert got == {u: at for at, u in enumerate(order, start=1)}
