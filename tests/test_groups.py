"""Groups of students: rings of near submissions and segments of like behaviour."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta

import pytest
from oracle import data_root

from learnlytics import schemas
from learnlytics.operators import components, parts, sessions
from learnlytics.operators.badges import units_passed_by_visits
from learnlytics.operators.features import FEATURE_COLUMNS
from learnlytics.operators.rings import submission_rings
from learnlytics.operators.segments import learner_segments
from learnlytics.plans import jobs

START = datetime(2024, 3, 31, 23, 30)


def works_of(spark, rows):
    """Made-up works (class, activity, user, minutes after START or None)."""
    return spark.createDataFrame([(u, c, a, None, None, None if m is None else START + timedelta(minutes=m), None, None)
                                  for c, a, u, m in rows], schemas.STUDENT_WORKS)


def test_rings_reach_over_partners_and_stay_within_a_class(spark):
    rows = [(1, a, u, m) for a in (10, 11) for u, m in ((5, 0), (3, 60), (9, 120), (7, 181))]  # 5-3-9, and 7 a minute too late
    rows += [(2, a, u, m) for a in (10, 11) for u, m in ((9, 0), (7, 0))] + [(1, 10, 5, 0)]
    rows += [(3, 10, 1, 0), (3, 10, 2, 0), (3, 11, 1, None), (3, 11, 2, None)]
    got = {tuple(r) for r in submission_rings(works_of(spark, rows)).collect()}
    assert got == {(1, 5, 3, 3, 1), (1, 3, 3, 3, 2), (1, 9, 3, 3, 1), (2, 9, 7, 2, 1), (2, 7, 7, 2, 1)}
    exact = {tuple(r) for r in submission_rings(works_of(spark, rows), minutes=0, min_activities=1).collect()}
    assert exact == {(2, 9, 7, 2, 1), (2, 7, 7, 2, 1), (3, 1, 1, 2, 1), (3, 2, 1, 2, 1)}
    assert submission_rings(works_of(spark, [])).count() == 0


def check_segments(features, segments, groups):
    """Recompute scales and centres from the rows; return the members of each segment."""
    logs = {key: [math.log1p(x) for x in row] for key, row in features.items()}
    n, points = len(logs), {key: [] for key in logs}
    for i in range(len(FEATURE_COLUMNS)):
        mean = sum(p[i] for p in logs.values()) / n
        dev = math.sqrt(sum((p[i] - mean) ** 2 for p in logs.values()) / n)
        for key, p in logs.items():
            points[key].append((p[i] - mean) / dev if dev > 1e-12 else 0.0)
    members: dict[int, list] = {}
    for key, (segment, _) in segments.items():
        members.setdefault(segment, []).append(key)
    assert segments.keys() == features.keys() and sorted(members) == list(range(groups))
    centres = {s: [sum(points[k][i] for k in own) / len(own) for i in range(len(FEATURE_COLUMNS))] for s, own in members.items()}
    for key, (segment, distance) in segments.items():
        assert distance == pytest.approx(math.dist(points[key], centres[segment]), abs=1e-6)
        assert distance <= min(math.dist(points[key], c) for c in centres.values()) + 0.01
    online = FEATURE_COLUMNS.index("online_seconds")
    means = [sum(features[k][online] for k in members[s]) / len(members[s]) for s in range(groups)]
    assert means == sorted(means)
    same: dict[tuple, set] = {}
    for key, row in features.items():
        same.setdefault(tuple(row), set()).add(segments[key][0])
    assert all(len(s) == 1 for s in same.values())
    return members


@pytest.mark.parametrize("folder,groups", [("sf0.01", 4), ("odd", 4), ("sf0.001", 9)])
def test_nobody_is_nearer_to_another_segment(spark, folder, groups):
    path = os.path.join(data_root(), folder)
    features = {tuple(r)[:3]: [r[c] for c in FEATURE_COLUMNS] for r in jobs.learner_features(spark, path).collect()}
    check_segments(features, {tuple(r)[:3]: tuple(r)[3:] for r in jobs.learner_segments(spark, path, groups).collect()}, groups)


def test_few_distinct_learners_are_segments_of_their_own(spark):
    columns = ["course_id", "class_id", "user_id", *FEATURE_COLUMNS]
    rows = [(1, 1, u, *[v] * 9) for u, v in ((1, 5), (2, 5), (3, 0), (4, 90))]
    frame = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in columns))
    got = {r.user_id: (r.segment, round(r.distance, 9)) for r in learner_segments(frame).collect()}
    assert got == {1: (1, 0.0), 2: (1, 0.0), 3: (0, 0.0), 4: (2, 0.0)}
    assert {r.segment for r in learner_segments(frame.filter("user_id < 3")).collect()} == {0}
    assert {r.segment for r in learner_segments(frame, 1).collect()} == {0}
    assert learner_segments(frame.limit(0)).count() == 0


def test_passed_units_come_from_one_scan_of_the_log(spark):
    plan = jobs.units_passed(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("duration_s#") and sum("Relation" in line and "duration_s#" in line for line in plan.splitlines()) == 1


def test_more_activities_than_a_word_holds(spark):
    """A made-up course of 130 activities: one learner opens all, one all but the last of unit 2."""
    syllabus = spark.createDataFrame([(7, i % 3, 1000 + i) for i in range(130)], "course_id long, unit int, activity_id long")
    missed = max(1000 + i for i in range(130) if i % 3 == 2)
    visits = spark.createDataFrame([(7, 1, u, 1000 + i, "video" if u < 3 else "text") for u in (1, 2, 3) for i in range(130)
                                    if u != 2 or 1000 + i != missed] + [(7, 1, 4, 5, "video")],
                                   "course_id long, class_id long, user_id long, activity_id long, activity_type string")
    got = {(r.user_id, r.unit) for r in units_passed_by_visits(visits, syllabus).collect()}
    assert got == {(1, 0), (1, 1), (1, 2), (2, 0), (2, 1)}
    everyone = {(r.user_id, r.unit) for r in units_passed_by_visits(visits, syllabus, "all").collect()}
    assert everyone == got | {(3, 0), (3, 1), (3, 2)}


def test_nodes_that_share_many_neighbours_keep_about_one_link_each(spark):
    links = spark.createDataFrame([(hub, node) for hub in range(20) for node in range(20, 60)], "a long, b long")
    assert links.count() == 800 and components._led_to_smallest(links).count() == 59
    assert {tuple(r) for r in components.components(links).collect()} == {(node, 0) for node in range(60)}


def test_learners_of_a_large_log_are_dealt_to_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_TASK", 10)
    visits = spark.range(200).selectExpr("id % 2 course_id", "id % 2 class_id", "id % 50 user_id", "id % 7 activity_id", "id * 60000 enter_ms", "60L duration_s")
    found = sessions.learning_sessions(visits)
    assert found.rdd.getNumPartitions() == 20
    assert found.agg({"visits": "sum"}).first()[0] == 200
    assert sessions.activity_transitions(visits).agg({"transitions": "sum"}).first()[0] == 200
    steps = sessions.activity_transitions(visits)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in steps
