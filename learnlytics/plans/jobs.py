"""Runnable jobs: each reads the platform tables from a folder and returns a DataFrame.

``data_dir`` holds one ``<table>.parquet`` per table (see
:mod:`learnlytics.schemas`).  Tables the platform stores but the folder does
not hold (courses, activities, classes, enrolment) are derived from the visit
log by the same operators the sync uses.  Jobs that write tables write below
the session's checkpoint folder, in a new folder per run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import audit as _audit
from ..operators import badges as _badges
from ..operators import clean as _clean
from ..operators import density as _density
from ..operators import durations as _durations
from ..operators import features as _features
from ..operators import forecast as _forecast
from ..operators import merge as _merge
from ..operators import misspelt as _misspelt
from ..operators import names as _names
from ..operators import online as _online
from ..operators import periods as _periods
from ..operators import reports as _reports
from ..operators import rings as _rings
from ..operators import scoring as _scoring
from ..operators import segments as _segments
from ..operators import sessions as _sessions
from ..operators import validation as _validation
from .. import schemas
from ..functions.time import date_to_epoch_ms
from ..operators import progress as _progress
from ..session import new_work_dir
from ..sources.tables import TableFolder, append_rows, read_table, write_new_table
from . import forms as _forms
from . import sync as _sync

_log = logging.getLogger(__name__)


def _t(spark: SparkSession, data_dir: str) -> TableFolder:
    return TableFolder(spark, data_dir)


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean.clean_visits(_t(spark, data_dir).access_log)


def _features_of(spark: SparkSession, data_dir: str, population: str = "video") -> DataFrame:
    t = _t(spark, data_dir)
    return _features.learner_features(t.access_log, t.video_lengths, population=population)


def _completions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reports.student_completions(_t(spark, data_dir).student_works)


def _log_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The names and combinations that the log shows, gathered in one scan and written once."""
    return write_new_table(_names.log_digest(_t(spark, data_dir).access_log), new_work_dir(spark, "log_digest"))


def _evidence(spark: SparkSession, data_dir: str) -> _validation.Evidence:
    """What the log proves about works, gathered in one scan and written once."""
    seen = write_new_table(_validation.evidence_ids(_t(spark, data_dir).access_log), new_work_dir(spark, "evidence"))
    return _validation.evidence_from_digest(seen.filter("user_id is null"), seen.filter("user_id is not null"))


# --- cleaning ----------------------------------------------------------------------

def clean_visits(spark, data_dir, course_id=None, class_id=None, min_seconds=_clean.MIN_VISIT_SECONDS):
    """Visits that count for scoring: longer than five seconds (all columns, repeats kept)."""
    return _clean.clean_visits(_t(spark, data_dir).access_log, course_id, class_id, min_seconds)


def drop_placeholder_names(spark, data_dir):
    """Log rows without a placeholder course or activity name."""
    return _clean.drop_placeholder_names(_t(spark, data_dir).access_log)


def export_window(spark, data_dir, start=None, end=None):
    """Visits from start to before end (UTC midnights), as the export request selects; all unless both are given."""
    return _clean.export_window(_t(spark, data_dir).access_log, start, end)


def normalize_users(spark, data_dir):
    """Users export rows with a user name, every value kept as stored text."""
    return _clean.normalize_users(_t(spark, data_dir).users_export)


def normalize_works(spark, data_dir):
    """The latest submission of every (user, class, activity) in the works export."""
    return _clean.normalize_works(_t(spark, data_dir).works_export)


def visit_times(spark, data_dir, tz="UTC"):
    """Enter and leave time of every cleaned visit, in epoch ms and as local ISO text."""
    return _features.visit_times(_visits(spark, data_dir), tz)


# --- names and dimensions ----------------------------------------------------------------

def latest_course_names(spark, data_dir):
    """One name per course: its latest real name in the log."""
    return _names.latest_course_names(_t(spark, data_dir).access_log)


def latest_activity_names(spark, data_dir):
    """One name and type per course activity: those of its latest named visit."""
    return _names.latest_activity_names(_t(spark, data_dir).access_log)


def visits_with_names(spark, data_dir):
    """Every visit with the course, class and activity names that held at its time."""
    return _periods.visits_with_names(_t(spark, data_dir).access_log)


def extract_classes(spark, data_dir):
    """Every (course, class, class name) seen in the log."""
    return _names.extract_classes(_t(spark, data_dir).access_log)


def extract_enrollment(spark, data_dir):
    """Every (class, user) seen in the log: any visit enrols."""
    return _names.extract_enrollment(_t(spark, data_dir).access_log)


def resolve_user_names(spark, data_dir):
    """Typed user names from self-check answers resolved to user ids."""
    t = _t(spark, data_dir)
    return _forms.resolve_user_names(t.self_check_answers, t.users)


def detect_user_changes(spark, data_dir):
    """Export rows that are new or differ from the stored users table."""
    t = _t(spark, data_dir)
    columns = ["user_id", *_clean.USER_ATTRIBUTES]
    return _merge.detect_changes(_clean.normalize_users(t.users_export), t.users, columns)


def valid_submissions(spark, data_dir):
    """Works export rows whose user is enrolled in the class and whose activity is the class's course's."""
    return _validation.valid_submissions(_t(spark, data_dir).works_export, _evidence(spark, data_dir))


def rejected_submissions(spark, data_dir):
    """Works export rows that fail validation, with the first reason."""
    return _validation.rejected_submissions(_t(spark, data_dir).works_export, _evidence(spark, data_dir))


# --- features ----------------------------------------------------------------------------

def learner_features(spark, data_dir, population="video"):
    """Nine behaviour features per learner (course, class, user) from the visit log."""
    return _features_of(spark, data_dir, population)


def learner_segments(spark, data_dir, groups=4):
    """Groups of learners who study alike, numbered by their mean online time."""
    return _segments.learner_segments(_features_of(spark, data_dir), groups)


def video_watch_ratio(spark, data_dir):
    """Each cleaned video visit with the video's length and the share of it watched."""
    return _features.video_watch_ratio(_visits(spark, data_dir), _t(spark, data_dir).video_lengths)


def video_totals(spark, data_dir):
    """Video seconds and views per learner."""
    return _features.video_totals(_visits(spark, data_dir))


def rewatch_counts(spark, data_dir):
    """Distinct videos each learner watched at least twice."""
    return _features.rewatch_counts(_visits(spark, data_dir))


def high_watch_counts(spark, data_dir, ratio=0.5):
    """Video visits per learner that lasted more than half the video."""
    return _features.high_watch_counts(_visits(spark, data_dir), _t(spark, data_dir).video_lengths, ratio)


def online_time(spark, data_dir):
    """Online seconds per learner over all activity types."""
    return _features.online_time(_visits(spark, data_dir))


def assignment_effort(spark, data_dir):
    """Assignment page visits and seconds per learner."""
    return _features.assignment_effort(_visits(spark, data_dir))


def discussion_effort(spark, data_dir):
    """Discussion visits and seconds per learner."""
    return _features.discussion_effort(_visits(spark, data_dir))


def duration_summary(spark, data_dir):
    """Visit-duration distribution per learner and activity type, with exact quartiles."""
    return _features.duration_summary(_visits(spark, data_dir))


def duration_quartiles_approx(spark, data_dir):
    """Approximate duration quartiles per learner and activity type, for very large logs."""
    return _features.duration_quartiles_approx(_visits(spark, data_dir))


def activity_time_trend(spark, data_dir, weeks=4):
    """Duration quartiles of each activity over the last ``weeks`` weeks, for every week, from written weekly summaries."""
    summaries = write_new_table(_durations.weekly_durations(_visits(spark, data_dir)), new_work_dir(spark, "weekly_durations"))
    return _durations.activity_time_trend(summaries, weeks)


def video_engagement(spark, data_dir):
    """Per video: length, viewers, views, high-watch views and mean watch ratio."""
    return _features.video_engagement(_visits(spark, data_dir), _t(spark, data_dir).video_lengths)


def online_peaks(spark, data_dir):
    """The busiest moment of each day, on the whole platform (class_id NULL) and in every class."""
    return _online.online_peaks(_visits(spark, data_dir))


def weekly_active_learners(spark, data_dir, tz="UTC"):
    """Active learners, visits and online seconds per class and ISO week."""
    return _features.weekly_active_learners(_visits(spark, data_dir), tz)


def activity_funnel(spark, data_dir):
    """Per class and activity: learners who opened it, who engaged (> 5 s), and works submitted."""
    t = _t(spark, data_dir)
    return _features.activity_funnel(t.access_log, t.student_works)


def learning_sessions(spark, data_dir, gap_minutes=30):
    """Study sessions per learner, with the time covered by visits."""
    return _sessions.learning_sessions(_visits(spark, data_dir), gap_minutes)


def activity_transitions(spark, data_dir):
    """Which activity learners open after each activity, and where they stop."""
    return _sessions.activity_transitions(_visits(spark, data_dir))


# --- scoring and badges -------------------------------------------------------------------

def _weights(weights: dict | None) -> _scoring.Weights:
    return _scoring.Weights(**(weights or {}))


def persistence_points(spark, data_dir, point_gap=30):
    """Persistence points per learner from online time."""
    return _scoring.persistence_points(_features_of(spark, data_dir), point_gap)


def engagement_points(spark, data_dir, time_point=10, review_point=2, watch_point=1):
    """Engagement points per learner with their three parts."""
    return _scoring.engagement_points(_features_of(spark, data_dir), time_point, review_point, watch_point)


def problem_solving_points(spark, data_dir, submit_point=3, stay_gap=10):
    """Problem-solving points per learner with their two parts."""
    return _scoring.problem_solving_points(_features_of(spark, data_dir), submit_point, stay_gap)


def social_points(spark, data_dir, view_point=1, stay_gap=5):
    """Social points per learner with their two parts."""
    return _scoring.social_points(_features_of(spark, data_dir), view_point, stay_gap)


def learner_scorecard(spark, data_dir, weights=None, gaps=_scoring.LEVEL_GAPS):
    """The four track totals and levels per learner; ``weights`` names those that differ from the platform's."""
    return _scoring.learner_scorecard(_features_of(spark, data_dir), _weights(weights), gaps)


def learner_levels(spark, data_dir, weights=None, gaps=_scoring.LEVEL_GAPS):
    """Points and level per learner and track."""
    return _scoring.learner_levels(_features_of(spark, data_dir), _weights(weights), gaps)


def score_report_lines(spark, data_dir, weights=None, gaps=_scoring.LEVEL_GAPS):
    """Four readable score lines per learner."""
    return _scoring.score_report_lines(_features_of(spark, data_dir), _weights(weights), gaps)


def level_badges(spark, data_dir, wrap_level_zero=False):
    """Badges earned on the four level tracks."""
    return _badges.level_badges(_scoring.learner_levels(_features_of(spark, data_dir)), wrap_level_zero)


def unit_activities(spark, data_dir):
    """Each syllabus unit's sorted activities and size."""
    return _badges.unit_activities(_t(spark, data_dir).syllabus)


def units_passed(spark, data_dir, population="video"):
    """Syllabus units each scored learner has passed (every activity visited)."""
    t = _t(spark, data_dir)
    return _badges.units_passed_by_visits(_clean.clean_visits(t.access_log), t.syllabus, population)


def unit_pass_rates(spark, data_dir, population="video"):
    """Per course and unit: scored learners who started it, who passed it, and the pass rate."""
    t = _t(spark, data_dir)
    visits = _clean.clean_visits(t.access_log)
    return _badges.unit_pass_rates(visits, t.syllabus, _badges.population_of(visits, population))


def unit_badges(spark, data_dir):
    """Unit-track badges for passed units 0 to 10."""
    return _badges.unit_badges(units_passed(spark, data_dir))


def award_badges(spark, data_dir, wrap_level_zero=False):
    """Every badge of every learner: level tracks and passed units."""
    t = _t(spark, data_dir)
    return _badges.award_badges(t.access_log, t.video_lengths, t.syllabus, wrap_level_zero)


def class_badge_counts(spark, data_dir):
    """Learners per class holding each badge, for the teacher's overview."""
    return _badges.class_badge_counts(award_badges(spark, data_dir))


def badge_first_earned(spark, data_dir):
    """When each learner first held each badge."""
    t = _t(spark, data_dir)
    return _progress.badge_first_earned(t.access_log, t.video_lengths, t.syllabus)


def class_engagement_trend(spark, data_dir):
    """Mean points that each class's learners have reached by the end of each ISO week."""
    t = _t(spark, data_dir)
    return _progress.class_engagement_trend(t.access_log, t.video_lengths)


# --- reports -------------------------------------------------------------------------------

def submission_rank(spark, data_dir):
    """Order in which students submitted each activity within their class."""
    return _reports.submission_rank(_t(spark, data_dir).student_works)


def activity_completions(spark, data_dir):
    """Students who completed each activity, per class."""
    return _reports.activity_completions(_t(spark, data_dir).student_works)


def student_completions(spark, data_dir):
    """Works each student completed, per class."""
    return _completions(spark, data_dir)


def solution_counts(spark, data_dir):
    """Reference solutions per activity."""
    return _reports.solution_counts(_t(spark, data_dir).solutions)


def activity_counts(spark, data_dir):
    """Activities and assignments per course."""
    return _reports.activity_counts(latest_activity_names(spark, data_dir))


def self_check_distribution(spark, data_dir):
    """Self-check answers per activity across classes."""
    return _reports.self_check_distribution(_t(spark, data_dir).student_works)


def weekly_attendance(spark, data_dir):
    """Submissions per student, class and ISO week."""
    return _reports.weekly_attendance(_t(spark, data_dir).student_works)


def completion_leaderboard(spark, data_dir, k=None):
    """Students of each class ranked by completed works (top k if given)."""
    return _reports.completion_leaderboard(_completions(spark, data_dir), k)


def completion_standing(spark, data_dir):
    """Every enrolled student's 'top N%' standing in the class."""
    return _reports.completion_standing(_completions(spark, data_dir), extract_enrollment(spark, data_dir))


def completion_density(spark, data_dir):
    """Smoothed density of completed-work counts per class on 200 grid points."""
    return _density.completion_density(_completions(spark, data_dir))


def density_peak(spark, data_dir):
    """Each class's density peak and every student's marker on it."""
    completions = _completions(spark, data_dir)
    return _density.density_peak(_density.completion_density(completions), completions)


def class_standing_report(spark, data_dir):
    """Completion page of every enrolled student: works, standing and the class's density peak."""
    completions = _completions(spark, data_dir)
    enrolled = extract_enrollment(spark, data_dir)
    standing = _reports.completion_standing(completions, enrolled)
    peaks = _density.density_peaks(_density.completion_density(completions))
    rows = (standing.join(completions, ["class_id", "user_id"], "left")
            .join(peaks, "class_id", "left"))
    return rows.select("class_id", "user_id", F.coalesce(F.col("completed"), F.lit(0)).cast("long").alias("completed"),
                       "top_percent", "peak_x", "peak_density")


def completion_forecast(spark, data_dir, as_of=None):
    """Works each student will still hand in after ``as_of`` (epoch ms; halfway through the log if not given), and what followed."""
    t = _t(spark, data_dir)
    if as_of is None:
        first, last = t.access_log.agg(F.min("enter_ms"), F.max("enter_ms")).first()
        as_of = ((first or 0) + (last or 0)) // 2
    return _forecast.completion_forecast(t.access_log, t.student_works, as_of)


def submission_rings(spark, data_dir, minutes=60, min_activities=2):
    """Groups of classmates who repeatedly hand in the same assignments at nearly the same time."""
    return _rings.submission_rings(_t(spark, data_dir).student_works, minutes, min_activities)


def student_work_report(spark, data_dir):
    """Per work: activity name, times, self-check, class completions, rank and solution count."""
    t = _t(spark, data_dir)
    return _reports.student_work_report(t.student_works, _names.latest_activity_names(t.access_log), t.solutions)


def student_courses(spark, data_dir):
    """Each user's enrolled classes with course, title and activity count."""
    t = _t(spark, data_dir)
    digest = _log_digest(spark, data_dir)
    return _reports.student_courses(t.users, _names.extract_enrollment(t.access_log), _names.class_names_from_digest(digest),
                                    _names.course_names_from_digest(digest), _names.activity_names_from_digest(digest))


def course_completion_rate(spark, data_dir):
    """Dashboard completion rate per user and enrolled class."""
    return _reports.course_completion_rate(student_courses(spark, data_dir), _completions(spark, data_dir))


def course_catalog(spark, data_dir):
    """Every course with its assignment and solution counts."""
    digest = _log_digest(spark, data_dir)
    return _reports.course_catalog(_names.course_names_from_digest(digest), _names.activity_names_from_digest(digest),
                                   _t(spark, data_dir).solutions)


def course_assignments(spark, data_dir):
    """Assignment activities of every course with their solution counts."""
    t = _t(spark, data_dir)
    return _reports.course_assignments(_names.latest_activity_names(t.access_log), t.solutions)


def activity_solutions(spark, data_dir):
    """Each activity's names, first solution text and whether it has one."""
    t = _t(spark, data_dir)
    log = t.access_log
    return _reports.activity_solutions(_names.latest_activity_names(log), _names.latest_course_names(log),
                                       t.solutions)


def self_check_status(spark, data_dir):
    """Each stored work with its user's name and self-check, as the form shows it."""
    t = _t(spark, data_dir)
    return _reports.self_check_status(t.student_works, t.users)


def user_admin_flags(spark, data_dir):
    """Whether each user holds the Admin role."""
    t = _t(spark, data_dir)
    return _reports.user_admin_flags(t.users, t.user_roles)


def active_students(spark, data_dir):
    """Students with a stored work in a class, with their real names."""
    t = _t(spark, data_dir)
    return _reports.active_students(t.student_works, t.users)


def inactive_students(spark, data_dir):
    """Students enrolled in a class (any visit) without a stored work there."""
    t = _t(spark, data_dir)
    return _reports.inactive_students(_names.extract_enrollment(t.access_log), t.student_works)


def roster_reconciliation(spark, data_dir):
    """Registrar roster names matched against active students of the class."""
    t = _t(spark, data_dir)
    return _reports.roster_reconciliation(t.roster, _reports.active_students(t.student_works, t.users))


def roster_near_matches(spark, data_dir):
    """Roster names without a learning record that are probably misspelt, with the students they may mean."""
    active = _reports.active_students(_t(spark, data_dir).student_works, _t(spark, data_dir).users)
    return _misspelt.roster_near_matches(roster_reconciliation(spark, data_dir), active)


def export_audit(spark, data_dir):
    """Which rows of the exports and teacher files are faulty, and why."""
    t = _t(spark, data_dir)
    return _audit.export_audit(t.access_log, t.works_export, t.users_export, t.video_lengths, t.syllabus, t.roster)


def term_report(spark, data_dir):
    """Every enrolled student's term: works, standing, attendance, points, passed units and badges."""
    t = _t(spark, data_dir)
    kept = lambda rows, name: write_new_table(rows, new_work_dir(spark, name))
    completions = _completions(spark, data_dir)
    # Two scans of the log feed everything: who and what is in it, and the totals of the visits that count.
    seen = kept(_names.learners_and_activities(t.access_log), "seen")
    activities = seen.filter("activity_id is not null and named").groupBy("course_id").agg(F.count("activity_id").alias("activities"))
    visits = _features.with_video_lengths(_clean.clean_visits(t.access_log), t.video_lengths)
    totals = kept(_features.activity_totals(visits), "totals")
    features = kept(_features.features_from_totals(totals), "features")
    passed = kept(_badges.units_passed(totals, t.syllabus, features), "passed")
    return _reports.term_report(
        seen.filter("activity_id is null").select("course_id", "class_id", "user_id"), t.users, completions, activities,
        _reports.class_positions(completions), _reports.weekly_attendance(t.student_works),
        _scoring.learner_scorecard(features), passed, _badges.badges_of(features, passed))


# --- syncs and form batches (write new tables) -------------------------------------------------

# Each sync of one table can go on from ``stored``, the result that an earlier run of it wrote; its counts are logged.

def _first_run_store(t: TableFolder) -> _sync.Store:
    return _sync.Store.first_run(t.users, t.student_works)


def _stored(spark: SparkSession, name: str, stored: str | None) -> DataFrame:
    return read_table(spark, stored, schemas.TABLES[name]) if stored else _sync.empty_table(spark, name)


def _reported(name: str, table: DataFrame, counts: dict[str, int]) -> DataFrame:
    _log.info("%s: %s", name, ", ".join(f"{n} {action}" for action, n in counts.items()))
    return table


def sync_users(spark, data_dir, stored=None):
    """Merge the users export into the stored users; returns the new table."""
    t = _t(spark, data_dir)
    users = _stored(spark, "users", stored) if stored else t.users
    done = _sync.sync_users(t.users_export, users, f"{new_work_dir(spark, 'sync_users')}/users")
    return _reported("users", done.table, done.counts)


def sync_courses(spark, data_dir, stored=None):
    """Merge the log's courses into the stored ones (none on a first run); returns the new table."""
    done = _sync.sync_courses(_t(spark, data_dir).access_log, _stored(spark, "courses", stored),
                              f"{new_work_dir(spark, 'sync_courses')}/courses")
    return _reported("courses", done.table, done.counts)


def sync_activities(spark, data_dir, stored=None):
    """Merge the log's activities into the stored ones (none on a first run); returns the new table."""
    done = _sync.sync_activities(_t(spark, data_dir).access_log, _stored(spark, "activities", stored),
                                 f"{new_work_dir(spark, 'sync_activities')}/activities")
    return _reported("activities", done.table, done.counts)


def sync_classes(spark, data_dir, stored=None):
    """Merge the log's classes into the stored ones (none on a first run); returns the new table."""
    done = _sync.sync_classes(_t(spark, data_dir).access_log, _stored(spark, "classes", stored),
                              f"{new_work_dir(spark, 'sync_classes')}/classes")
    return _reported("classes", done.table, done.counts)


def sync_enrollment(spark, data_dir, stored=None):
    """The stored (class, user) pairs (none on a first run) and the log's new ones, which alone are written."""
    location = f"{new_work_dir(spark, 'sync_enrollment')}/enrollment"
    known = _stored(spark, "enrollment", stored)
    inserted = Observation("sync_enrollment_pairs")
    pairs = _sync.new_enrollment_pairs(_t(spark, data_dir).access_log, known)
    append_rows(pairs.observe(inserted, F.count(F.lit(1)).alias("inserted")), location)
    return _reported("enrollment", known.unionByName(read_table(spark, location, schemas.ENROLLMENT)), inserted.get)


def sync_works(spark, data_dir, stored=None):
    """Merge valid submissions into the stored works; returns the new table."""
    t = _t(spark, data_dir)
    out = new_work_dir(spark, "sync_works")
    works = _stored(spark, "student_works", stored) if stored else t.student_works
    done = _sync.sync_works(t.works_export, works, _validation.evidence_from_log(t.access_log), f"{out}/student_works",
                            f"{out}/rejected_works")
    return _reported("student_works", done.table, done.counts)


def sync_all(spark, data_dir, store=None, target=None):
    """Run the whole sync; returns row counts per table and action.

    ``store`` is the folder of tables that an earlier run wrote, and ``target`` a new folder for this run's.
    """
    t = _t(spark, data_dir)
    exports = _sync.Exports(t.users_export, t.access_log, t.works_export)
    before = _sync.Store.read(spark, store) if store else _first_run_store(t)
    _, counts = _sync.sync_all(exports, before, target or new_work_dir(spark, "sync_all"))
    return counts


def _daily_exports(t: TableFolder, until: str) -> list[_sync.Exports]:
    """The exports as they stood before ``until``, and whole."""
    midnight = F.to_date(F.lit(until), "yyyy-M-d").cast("timestamp_ntz")
    early = _sync.Exports(t.users_export, t.access_log.filter(F.col("enter_ms") < date_to_epoch_ms(until)),
                          t.works_export.filter(F.col("submit_time") < midnight))
    return [early, _sync.Exports(t.users_export, t.access_log, t.works_export)]


def repeated_sync(spark, data_dir, until="2024-9-1"):
    """Three syncs into one kept store, first of the exports before ``until``, then twice of all; counts per run."""
    t = _t(spark, data_dir)
    early, whole = _daily_exports(t, until)
    return _sync.repeated_sync([early, whole, whole], _first_run_store(t), new_work_dir(spark, "repeated_sync"))[1]


def sync_change_feed(spark, data_dir, until="2024-9-1"):
    """What each of the syncs of :func:`repeated_sync` changed, row by row.

    The second run is taken back once and made again, as after a faulty export.
    """
    t = _t(spark, data_dir)
    early, whole = _daily_exports(t, until)
    out = new_work_dir(spark, "sync_change_feed")
    kept, _ = _sync.repeated_sync([early, whole], _first_run_store(t), out)
    first = kept.version - 1
    kept.undo()
    for attempt in ("again", "last"):
        _sync.sync_into(whole, kept, f"{out}/rejected_works/{attempt}")
    return _sync.change_feed(kept, {1: first, 2: kept.version - 1, 3: kept.version})


def upsert_solutions(spark, data_dir):
    """Apply the batch of solution edits; returns the new solutions table."""
    t = _t(spark, data_dir)
    return _forms.upsert_solutions(t.solutions, t.solution_edits,
                                   f"{new_work_dir(spark, 'upsert_solutions')}/solutions")


def record_self_checks(spark, data_dir):
    """Apply the batch of self-check answers; returns the new student works."""
    t = _t(spark, data_dir)
    table, counts = _forms.record_self_checks(t.student_works, t.users, t.self_check_answers,
                                              f"{new_work_dir(spark, 'record_self_checks')}/student_works")
    return _reported("self_checks", table, counts)
