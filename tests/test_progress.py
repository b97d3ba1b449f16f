"""Badge times, class trends and the term report against their definitions, recomputed at every moment of small logs."""

from __future__ import annotations

import os
import random
from datetime import datetime, timezone

import pytest
from oracle import data_root
from pyspark.sql import functions as F

from learnlytics import schemas
from learnlytics.operators import badges, features, progress, scoring
from learnlytics.plans import jobs
from learnlytics.session import new_work_dir

DAY = 86_400_000
START = int(datetime(2024, 12, 16, tzinfo=timezone.utc).timestamp() * 1000)


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up visits of six learners over four weeks around New Year, some of them at the same moment or repeated."""
    pick = random.Random(4)
    kinds = ["video", "video", "assignment", "discussion", "page"]
    visits = []
    for i in range(150):
        activity = pick.randrange(8)
        visits.append((i, pick.randrange(6), 1, "C", pick.randrange(2), "K", activity, "x", kinds[activity % 5],
                       START + pick.randrange(28) * DAY // 2 * 2, pick.choice([None, 3, 600, 4000, 9000])))
    log = spark.createDataFrame(visits + visits[:10], schemas.ACCESS_LOG)
    lengths = spark.createDataFrame([(1, 0, 900), (2, 1, 5000), (3, 5, 0)], schemas.VIDEO_LENGTHS)
    syllabus = spark.createDataFrame([(1, 1, 0, 0), (2, 1, 0, 2), (3, 1, 1, 3), (4, 1, 12, 1)], schemas.SYLLABUS)
    return log.cache(), lengths.cache(), syllabus.cache()


def test_badges_are_held_from_the_moment_they_are_earned(spark, tables):
    log, lengths, syllabus = tables
    earned = [tuple(r) for r in progress.badge_first_earned(log, lengths, syllabus).collect()]
    assert len({r[:5] for r in earned}) == len(earned) > 20
    moments = sorted({r.enter_ms for r in log.collect()})
    for moment in [*moments[::7], moments[-1]]:
        held = badges.award_badges(log.filter(F.col("enter_ms") <= moment), lengths, syllabus).collect()
        assert {tuple(r) for r in held} == {r[:5] for r in earned if r[5] <= moment}


def test_trend_shows_the_scorecard_at_the_end_of_each_week(spark, tables):
    log, lengths, _ = tables
    got = {tuple(r)[:4]: tuple(r)[4:] for r in progress.class_engagement_trend(log, lengths).collect()}
    assert {key[2:] for key in got} == {(2024, 51), (2024, 52), (2025, 1), (2025, 2)}
    for number, week in enumerate(sorted({key[2:] for key in got}), start=1):
        until = log.filter(F.col("enter_ms") < START + 7 * number * DAY)
        cards = scoring.learner_scorecard(features.learner_features(until, lengths)).groupBy("course_id", "class_id").agg(
            F.count(F.lit(1)), *[F.avg(f"{t}_points") for t in scoring.TRACKS]).collect()
        for card in cards:
            key = (*tuple(card)[:2], *week)
            assert key not in got or got[key] == pytest.approx(tuple(card)[2:])


def test_term_report_agrees_with_its_parts(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = {(r.course_id, r.class_id, r.user_id): r for r in jobs.term_report(spark, folder).collect()}
    log = spark.read.parquet(f"{folder}/access_log.parquet")
    assert len(rows) == log.select(*schemas.LEARNER).distinct().count()
    assert sum(r.badges for r in rows.values()) == jobs.award_badges(spark, folder).count()
    assert sum(r.units_passed for r in rows.values()) == jobs.units_passed(spark, folder).count()
    cards = {tuple(r)[:3]: r.social_points for r in jobs.learner_scorecard(spark, folder).collect()}
    assert {key: r.social_points for key, r in rows.items() if r.social_points is not None} == cards
    activities = {r.course_id: r.activities for r in jobs.activity_counts(spark, folder).collect()}
    assert all(abs(r.completion_rate - 100 * r.completed / activities[r.course_id]) <= 0.5 for r in rows.values())
    standing = {(r.class_id, r.user_id): r.top_percent for r in jobs.completion_standing(spark, folder).collect()}
    assert all(r.top_percent == standing[r.class_id, r.user_id] for r in rows.values())


def test_third_sync_of_the_same_exports_changes_nothing(spark):
    rows = jobs.repeated_sync(spark, os.path.join(data_root(), "sf0.001")).collect()
    counts = {(r.run, r.table_name, r.action): r.rows for r in rows}
    assert len(rows) == len(counts) == 57
    assert all(n == 0 for (run, _, action), n in counts.items() if run == 3 and action in ("inserted", "updated"))
    assert sum(n for (run, _, action), n in counts.items() if run == 2 and action in ("inserted", "updated")) > 0
    single = {(r.table_name, r.action): r.rows for r in jobs.sync_all(spark, os.path.join(data_root(), "sf0.001")).collect()}
    for table in ("courses", "activities", "classes", "enrollment", "student_works"):
        assert counts[1, table, "inserted"] + counts[2, table, "inserted"] == single[table, "inserted"]


def test_whole_sync_goes_on_from_a_stored_one(spark):
    data, store = os.path.join(data_root(), "sf0.001"), new_work_dir(spark, "test-store")
    jobs.sync_all(spark, data, target=f"{store}/1")
    again = jobs.sync_all(spark, data, store=f"{store}/1", target=f"{store}/2")
    assert again.filter("action in ('inserted', 'updated') and rows > 0").count() == 0
