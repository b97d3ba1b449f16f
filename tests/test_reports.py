"""Report pages and form batches against rows worked out by hand, on small tables made up here."""

from __future__ import annotations

from datetime import datetime

import pytest

from learnlytics import schemas
from learnlytics.operators import badges, features, names, reports
from learnlytics.plans import forms, sync
from learnlytics.session import new_work_dir

JAN = [datetime(2024, 1, day) for day in range(1, 10)]


def rows_of(frame) -> set[tuple]:
    rows = [tuple(r) for r in frame.collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def log_of(spark, visits):
    """Visits from (user, class, class name, activity, activity name, type, enter_ms, duration) in course 1."""
    return spark.createDataFrame([(i, user, 1, "Logic", group, group_name, activity, name, kind, enter, duration)
                                  for i, (user, group, group_name, activity, name, kind, enter, duration) in enumerate(visits)],
                                 schemas.ACCESS_LOG)


def works_of(spark, works):
    """Stored works from (user, class, activity, submit_time, self_check, self_check_time)."""
    return spark.createDataFrame([(user, group, activity, None, None, *rest) for user, group, activity, *rest in works],
                                 schemas.STUDENT_WORKS)


def users_of(spark, users):
    return spark.createDataFrame([(user, name, None, None, None, None, None) for user, name in users], schemas.USERS)


@pytest.fixture(scope="module")
def courses(spark):
    return spark.createDataFrame([(1, "Logic"), (2, "Ethics"), (3, "Empty")], schemas.COURSES)


@pytest.fixture(scope="module")
def activities(spark):
    return spark.createDataFrame([(1, 100, "Essay", "assignment"), (1, 101, "Talk", "discussion"),
                                  (2, 100, "Essay again", "assignment"), (2, 200, "Clip", "video")], schemas.ACTIVITIES)


@pytest.fixture(scope="module")
def solutions(spark):
    return spark.createDataFrame([(1002, 100, ""), (1001, 100, "first"), (1011, 101, None)], schemas.SOLUTIONS)


def test_student_courses(spark, courses, activities):
    enrolled = spark.createDataFrame([(10, 1), (20, 1), (10, 9), (99, 2)], schemas.ENROLLMENT)
    classes = spark.createDataFrame([(1, 10, "Monday"), (2, 20, None)], schemas.CLASSES)
    got = reports.student_courses(users_of(spark, [(1, "ann"), (2, "bob")]), enrolled, classes, courses, activities)
    assert rows_of(got) == {(1, 10, 1, "Logic- Monday", 2), (1, 20, 2, None, 2)}


def test_course_catalog_counts_solutions_of_all_activities(courses, activities, solutions):
    assert rows_of(reports.course_catalog(courses, activities, solutions)) == {
        (1, "Logic", 1, 3), (2, "Ethics", 1, 2), (3, "Empty", 0, 0)}


def test_course_assignments(activities, solutions):
    assert rows_of(reports.course_assignments(activities, solutions)) == {(1, 100, "Essay", 2), (2, 100, "Essay again", 2)}


def test_activity_solutions_show_the_first_text(courses, activities, solutions):
    assert rows_of(reports.activity_solutions(activities, courses, solutions)) == {
        (1, 100, "Logic", "Essay", "first", True), (1, 101, "Logic", "Talk", "", False),
        (2, 100, "Ethics", "Essay again", "first", True), (2, 200, "Ethics", "Clip", "", False)}


def test_student_work_report(spark, activities, solutions):
    works = works_of(spark, [(1, 10, 100, JAN[1], "same", JAN[2]), (2, 10, 100, JAN[0], None, None),
                             (3, 10, 777, JAN[0], None, None)])
    assert rows_of(reports.student_work_report(works, activities, solutions)) == {
        (10, 1, 100, "Essay again", JAN[1], "same", JAN[2], 2, 2, 2), (10, 2, 100, "Essay again", JAN[0], None, None, 2, 1, 2)}


def test_roster_names_match_exactly_within_their_class(spark):
    roster = spark.createDataFrame([(1, 10, "a", "Ann Lee"), (2, 10, "a", "Ann Lee"), (3, 10, "b", "Ann Lee "), (4, 10, "c", None),
                                    (5, 20, "a", "Ann Lee")], schemas.ROSTER)
    active = spark.createDataFrame([(10, 1, "Ann Lee"), (10, 2, None)], "class_id long, user_id long, real_name string")
    assert rows_of(reports.roster_reconciliation(roster, active)) == {
        (10, "Ann Lee", True), (10, "Ann Lee ", False), (10, None, False), (20, "Ann Lee", False)}


def test_inactive_students_have_no_work_in_that_class(spark):
    enrolled = spark.createDataFrame([(10, 1), (10, 2), (20, 1)], schemas.ENROLLMENT)
    works = works_of(spark, [(1, 10, 100, None, None, None), (1, 10, 101, None, None, None)])
    assert rows_of(reports.inactive_students(enrolled, works)) == {(10, 2), (20, 1)}


def test_only_the_exact_role_makes_an_admin(spark):
    roles = spark.createDataFrame([(1, "Admin"), (1, "Student"), (2, "admin"), (2, "Admin ")], schemas.USER_ROLES)
    got = reports.user_admin_flags(users_of(spark, [(1, "a"), (2, "b"), (3, "c")]), roles)
    assert rows_of(got) == {(1, True), (2, False), (3, False)}


def test_typed_names_ignore_case_and_trailing_spaces(spark):
    typed = spark.createDataFrame([("Ann",), ("Ann",), ("ann  ",), (" ann",), ("nobody",), (None,)], "user_name string")
    users = users_of(spark, [(5, "ANN"), (3, "Ann "), (4, None)])
    assert rows_of(forms.resolve_user_names(typed, users)) == {("Ann", 3), ("ann  ", 3), (" ann", None), ("nobody", None)}


def test_self_checks_of_a_batch(spark):
    works = works_of(spark, [(1, 10, 100, JAN[0], None, None), (2, 10, 100, JAN[0], "same", None)])
    answers = spark.createDataFrame([
        (1, "Ann", 10, 100, "better", JAN[0]), (2, "ann ", 10, 100, "close", JAN[1]), (3, "ann", 10, 100, "none", JAN[1]),
        (4, "bob", 10, 100, "Better", JAN[4]), (5, "bob", 10, 999, "same", JAN[0]), (6, "eve", 10, 100, "same", JAN[0]),
    ], schemas.SELF_CHECK_ANSWERS)
    table, counts = forms.record_self_checks(works, users_of(spark, [(1, "ann"), (2, "bob")]), answers,
                                             new_work_dir(spark, "test-self-checks"))
    assert rows_of(table.select("user_id", "self_check", "self_check_time")) == {(1, "none", JAN[1]), (2, "same", None)}
    assert counts == {"applied": 1, "ignored": 5}


def test_latest_edit_reaches_every_solution_of_its_activity(spark):
    stored = spark.createDataFrame([(1001, 100, "old"), (1002, 100, "older"), (2001, 200, "keep")], schemas.SOLUTIONS)
    edits = spark.createDataFrame([(1, 100, "new", JAN[0]), (2, 100, "newest", JAN[1]), (3, 300, "", JAN[0])], schemas.SOLUTION_EDITS)
    assert rows_of(forms.upsert_solutions(stored, edits, new_work_dir(spark, "test-solutions"))) == {
        (1001, 100, "newest"), (1002, 100, "newest"), (2001, 200, "keep"), (3001, 300, "")}


def test_latest_activity_name_and_type(spark):
    visit = lambda name, kind, at: (7, 10, "K", 100, name, kind, at, 9)
    log = log_of(spark, [visit("Draft", "page", 1), visit("Final", "assignment", 5), visit("Final", "page", 5),
                         visit("[object Object]", "video", 8), visit(None, "video", 9)])
    assert rows_of(names.latest_activity_names(log)) == {(1, 100, "Final", "page")}


def test_sync_classes_takes_the_latest_name(spark):
    visit = lambda group, name, at: (7, group, name, 100, "A", "page", at, 9)
    log = log_of(spark, [visit(10, "New", 5), visit(10, "Older", 3), visit(10, None, 9), visit(20, "B", 1)])
    stored = spark.createDataFrame([(1, 10, "Old"), (1, 30, "Kept")], schemas.CLASSES)
    result = sync.sync_classes(log, stored, new_work_dir(spark, "test-classes"))
    assert rows_of(result.table) == {(1, 10, "New"), (1, 20, "B"), (1, 30, "Kept")}
    assert (result.counts["inserted"], result.counts["updated"]) == (1, 1)


def test_videos_of_zero_and_unknown_length(spark):
    watch = lambda user, video, seconds: (user, 10, "K", video, "V", "video", 1, seconds)
    visits = log_of(spark, [watch(7, 1, 300), watch(7, 1, 450), watch(8, 1, 600), watch(7, 2, 50), watch(7, 3, 50)])
    lengths = spark.createDataFrame([(1, 1, 600), (2, 2, 0)], schemas.VIDEO_LENGTHS)
    got = {r.activity_id: r for r in features.video_engagement(visits, lengths).collect()}
    assert (got[1].viewers, got[1].views, got[1].high_watch_views, got[1].mean_watch_ratio) == (2, 3, 2, 0.75)
    assert got[2].length_s == 0 and got[3].length_s is None
    assert got[2].mean_watch_ratio is None and got[3].mean_watch_ratio is None


def test_weekly_active_learners(spark):
    tuesday = 1617118219999  # 30 March 2021
    visit = lambda user, at, seconds: (user, 10, "K", 1, "A", "page", at, seconds)
    visits = log_of(spark, [visit(7, tuesday, 10), visit(7, tuesday, 20), visit(8, tuesday, 30), visit(8, tuesday + 7 * 86_400_000, 40)])
    assert rows_of(features.weekly_active_learners(visits)) == {(10, 2021, 13, 2, 3, 60), (10, 2021, 14, 1, 1, 40)}


def test_activity_funnel(spark):
    visit = lambda user, seconds: (user, 10, "K", 1, "A", "assignment", 1, seconds)
    log = log_of(spark, [visit(7, 3), visit(7, 5), visit(8, 9), visit(9, None)])
    works = works_of(spark, [(8, 10, 1, None, None, None)])
    assert rows_of(features.activity_funnel(log, works)) == {(10, 1, 3, 1, 1)}


def test_unit_pass_rates(spark):
    visit = lambda user, activity: (user, 10, "K", activity, "A", "video", 1, 60)
    visits = log_of(spark, [visit(7, 1), visit(7, 2), visit(8, 1), visit(9, 5)])
    syllabus = spark.createDataFrame([(1, 1, 0, 1), (2, 1, 0, 2), (3, 1, 0, 2)], schemas.SYLLABUS)
    got = badges.unit_pass_rates(visits, syllabus, badges.population_of(visits)).collect()
    assert [(r.course_id, r.unit, r.unit_size, r.learners_started, r.learners_passed, r.pass_rate) for r in got] == [(1, 0, 2, 2, 1, 0.5)]
