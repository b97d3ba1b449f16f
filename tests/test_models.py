"""Operators against brute-force Python versions, on small random inputs with NULLs and ties."""

from __future__ import annotations

import math
import statistics
from datetime import date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from learnlytics import schemas
from learnlytics.operators import badges, density, merge, names, ranking, reports, scoring, validation
from learnlytics.plans import sync

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
values = st.sampled_from([None, "a", "b", ""])


@SETTINGS
@given(store=st.dictionaries(st.integers(0, 6), st.tuples(values, values), max_size=6),
       candidates=st.dictionaries(st.integers(0, 6), st.tuples(values, values), max_size=6))
def test_upsert_matches_model(spark, store, candidates):
    schema = "k long, x string, y string, z string"
    stored = spark.createDataFrame([(k, x, y, f"z{k}") for k, (x, y) in store.items()], schema)
    new = spark.createDataFrame([(k, x, y) for k, (x, y) in candidates.items()], "k long, x string, y string")
    got = {r.k: (r.x, r.y, r.z, r.action) for r in merge.upsert_rows(stored, new, ["k"], ["x", "y"]).collect()}
    want = {}
    for k in set(store) | set(candidates):
        if k not in store:
            want[k] = (*candidates[k], None, "inserted")
        elif k not in candidates:
            want[k] = (*store[k], f"z{k}", "kept")
        elif candidates[k] != store[k]:
            want[k] = (*candidates[k], f"z{k}", "updated")
        else:
            want[k] = (*store[k], f"z{k}", "unchanged")
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.integers(0, 4)), max_size=60))
def test_rank_within_matches_sorting(spark, rows):
    data = [(g, i, v) for i, (g, v) in enumerate(rows)]
    frame = spark.createDataFrame(data, "g long, id long, v long")
    ranked = ranking.rank_within(frame, ["g"], [F.col("v").desc(), F.col("id")], "rank", "size")
    got = {r.id: (r.rank, r.size) for r in ranked.collect()}
    want = {}
    for g in {g for g, _, _ in data}:
        group = sorted((r for r in data if r[0] == g), key=lambda r: (-r[2], r[1]))
        for position, (_, i, _) in enumerate(group, start=1):
            want[i] = (position, len(group))
    assert got == want


@SETTINGS
@given(visits=st.lists(st.tuples(st.integers(1, 2), st.integers(0, 5), st.sampled_from(
    [None, "undefined", "A", "B", "b"])), max_size=30))
def test_latest_course_name_matches_model(spark, visits):
    rows = [(i, 1, c, name, 1, "K", 1, "x", "page", t, 10) for i, (c, t, name) in enumerate(visits)]
    log = spark.createDataFrame(rows, schemas.ACCESS_LOG)
    got = {r.course_id: r.course_name for r in names.latest_course_names(log).collect()}
    want = {}
    for c, t, name in visits:
        if name is not None and name != "undefined" and (c not in want or (t, name) > want[c]):
            want[c] = (t, name)
    assert got == {c: name for c, (_, name) in want.items()}


@SETTINGS
@given(visited=st.sets(st.tuples(st.integers(1, 3), st.integers(1, 6)), max_size=15),
       units=st.dictionaries(st.integers(0, 3), st.sets(st.integers(1, 6), min_size=1, max_size=3), max_size=4))
def test_units_passed_matches_model(spark, visited, units):
    log = spark.createDataFrame([(i, u, 1, "C", 1, "K", a, "x", "video", 1, 30)
                                 for i, (u, a) in enumerate(sorted(visited))], schemas.ACCESS_LOG)
    syllabus = spark.createDataFrame([(i, 1, unit, a) for i, (unit, a) in enumerate(
        (unit, a) for unit, acts in units.items() for a in sorted(acts))], schemas.SYLLABUS)
    got = {(r.user_id, r.unit) for r in badges.units_passed(log, syllabus).collect()}
    want = {(u, unit) for u in {u for u, _ in visited} for unit, acts in units.items()
            if acts <= {a for v, a in visited if v == u}}
    assert got == want


@SETTINGS
@given(counts=st.lists(st.integers(0, 12), min_size=1, max_size=12))
def test_density_matches_direct_evaluation(spark, counts):
    frame = spark.createDataFrame([(1, u, c) for u, c in enumerate(counts)],
                                  "class_id long, user_id long, completed long")
    got = {r.grid_i: (r.x, r.density) for r in density.completion_density(frame).collect()}
    n = len(counts)
    if n < 2 or statistics.stdev(counts) == 0:
        assert got == {}
        return
    h = statistics.stdev(counts) * n ** -0.2
    lo, hi = min(counts), max(counts)
    for i in range(200):
        x = (lo - 3 * h) + i * (hi - lo + 6 * h) / 199
        d = sum(math.exp(-((x - c) / h) ** 2 / 2) for c in counts) / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(got[i][0], x, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(got[i][1], d, rel_tol=1e-9, abs_tol=1e-12)


@SETTINGS
@given(days=st.lists(st.dates(min_value=date(2019, 12, 20), max_value=date(2026, 1, 10)), min_size=1, max_size=20))
def test_iso_weeks_match_python(spark, days):
    works = spark.createDataFrame([(1, 1, i, None, None, datetime(d.year, d.month, d.day, 12), None, None)
                                   for i, d in enumerate(days)], schemas.STUDENT_WORKS)
    got = {(r.iso_year, r.iso_week): r.submissions for r in reports.weekly_attendance(works).collect()}
    want = {}
    for d in days:
        year, week, _ = d.isocalendar()
        want[(year, week)] = want.get((year, week), 0) + 1
    assert got == want


@SETTINGS
@given(seconds=st.integers(0, 100_000), rewatched=st.integers(0, 30), high=st.integers(0, 30))
def test_engagement_points_match_float_arithmetic(spark, seconds, rewatched, high):
    features = spark.createDataFrame([(1, 1, 1, seconds, rewatched, high)],
                                     "course_id long, class_id long, user_id long, video_seconds long, "
                                     "rewatched_videos long, high_watch_views long")
    row = scoring.engagement_points(features).collect()[0]
    a, b, c = seconds / 60 / 10, 2.0 * rewatched, 1.0 * high
    assert (row.engagement_points, row.time_part, row.rewatch_part, row.watch_part) == (
        math.floor(a + b + c), math.floor(a), math.floor(b), math.floor(c))


@SETTINGS
@given(visits=st.lists(st.tuples(st.integers(1, 2), st.integers(1, 3), st.integers(1, 3), st.integers(1, 4),
                                 st.sampled_from(["Act", "[object Object]", None])), max_size=12),
       works=st.lists(st.tuples(st.integers(1, 3), st.integers(1, 4), st.integers(1, 4)), max_size=12))
def test_validation_reasons_match_model(spark, visits, works):
    log = spark.createDataFrame([(i, u, c, "C", k, "K", a, name, "page", 1, 9)
                                 for i, (c, k, u, a, name) in enumerate(visits)], schemas.ACCESS_LOG)
    export = spark.createDataFrame([(i, u, k, a, None, None) for i, (u, k, a) in enumerate(works)],
                                   schemas.WORKS_EXPORT)
    got = {r.source_row: r.reason for r in validation.check_submissions(
        export, validation.evidence_from_log(log)).collect()}
    want = {}
    for i, (u, k, a) in enumerate(works):
        courses = {c for c, kk, _, _, _ in visits if kk == k}
        if not courses:
            want[i] = "unknown_class"
        elif not any(kk == k and uu == u for _, kk, uu, _, _ in visits):
            want[i] = "not_enrolled"
        elif not any(c in courses and aa == a and name != "[object Object]" for c, _, _, aa, name in visits):
            want[i] = "activity_not_in_course"
        else:
            want[i] = None
    assert got == want


@SETTINGS
@given(stored=st.dictionaries(st.integers(1, 5), st.tuples(values, values), max_size=5),
       export=st.lists(st.tuples(st.integers(1, 5), st.sampled_from([None, "n1", "n2"]), values), max_size=8))
def test_users_merge_matches_model(spark, stored, export):
    users = spark.createDataFrame([(k, f"u{k}", p, None, None, e, None) for k, (p, e) in stored.items()],
                                  schemas.USERS)
    rows = spark.createDataFrame([(i, k, name, p, None, None, None, None) for i, (k, name, p) in enumerate(export)],
                                 schemas.USERS_EXPORT)
    got = {r.user_id: (r.user_name, r.phone, r.email, r.action) for r in sync.users_merge(rows, users).collect()}
    latest = {}
    for i, (k, name, p) in enumerate(export):
        if name is not None:
            latest[k] = (name, p)
    want = {}
    for k in set(stored) | set(latest):
        old = (f"u{k}", stored[k][0], stored[k][1]) if k in stored else None
        if k not in latest:
            want[k] = (*old, "kept")
        else:
            new = (latest[k][0], latest[k][1], None)
            action = "inserted" if old is None else ("unchanged" if new == old else "updated")
            want[k] = (*new, action) if action != "unchanged" else (*old, action)
    assert got == want
