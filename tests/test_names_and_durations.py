"""Names of their time, duration trends and misspelt roster names against brute force."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from oracle import data_root

from learnlytics import schemas
from learnlytics.operators.misspelt import roster_near_matches
from learnlytics.operators.periods import ALWAYS, FOREVER, name_periods
from learnlytics.plans import jobs


def test_late_renames_and_ties_make_exact_periods(spark):
    hour = 3_600_000
    rows = [(5 * hour, "B"), (1, "A"), (2, "A"), (5 * hour, "A"), (9 * hour, "B"), (9 * hour + 5, "A"), (9 * hour + 6, "C"), (20 * hour, "C")]
    named = spark.createDataFrame([(1, *r) for r in rows + rows[:3]] + [(2, 7, "only")], "course_id long, enter_ms long, course_name string").repartition(4)
    got = sorted(tuple(r) for r in name_periods(named, ["course_id"], "course_name").collect())
    assert got == sorted([(1, "A", ALWAYS, 5 * hour), (1, "B", 5 * hour, 9 * hour + 5), (1, "A", 9 * hour + 5, 9 * hour + 6),
                          (1, "C", 9 * hour + 6, FOREVER), (2, "only", ALWAYS, FOREVER)])


@pytest.mark.parametrize("weeks", [1, 4])
def test_quartiles_of_any_span_have_nearly_the_right_rank(spark, weeks):
    folder = os.path.join(data_root(), "sf0.01")
    durations = defaultdict(list)
    for r in jobs.clean_visits(spark, folder).select("course_id", "activity_id", "enter_ms", "duration_s").collect():
        day = datetime.fromtimestamp(r.enter_ms // 1000, timezone.utc).date()
        durations[r.course_id, r.activity_id, day - timedelta(day.weekday())].append(r.duration_s)
    got = {tuple(r)[:4]: r for r in jobs.activity_time_trend(spark, folder, weeks).collect()}
    assert len(got) == len(durations)
    for course, activity, monday in durations:
        own = sorted(d for back in range(weeks) for d in durations.get((course, activity, monday - timedelta(7 * back)), []))
        row = got[course, activity, *monday.isocalendar()[:2]]
        assert row.visits == len(own)
        for share, value in ((0.25, row.q1_s), (0.5, row.median_s), (0.75, row.q3_s)):
            low, high = own.index(value) + 1, len(own) - own[::-1].index(value)
            assert low - 0.01 * len(own) - 1 <= share * len(own) <= high + 0.01 * len(own) + 1


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_near_matches_equal_brute_force(spark):
    # Made-up names.
    listed = ["Anna Lee", "Ana Lee", "bob", "Bo", "王小明", "李四", "  ", "", None, "Zoë Ng", "Max Mus", "aab", "Anna Lee "]
    known = ["anna lee", "Anna Leee", "Bob", "Bop", "Bo ", "Box", "王小朋", "李五", "", None, "Zoe Ng", "Xam Mus", "aba", "ab", "Ana Lee"]
    roster = spark.createDataFrame([(c, n, n == "Ana Lee") for c in (1, 2) for n in listed], "class_id long, name string, has_record boolean")
    active = spark.createDataFrame([(1, i, n) for i, n in enumerate(known)], "class_id long, user_id long, real_name string")
    want = set()
    for name in set(listed) - {None, "Ana Lee"}:
        for i, real in enumerate(known):
            a, b = name.strip(" ").lower(), (real or "").strip(" ").lower()
            if real not in listed and a and b and (edits(a, b) == 0 or (edits(a, b) == 1 and min(len(a), len(b)) >= 3)):
                want.add((1, name, i, real, edits(a, b)))
    got = [tuple(r) for r in roster_near_matches(roster, active).collect()]
    assert len(got) == len(set(got)) > 5 and set(got) == want


def test_names_agree_with_the_latest_ones(spark):
    folder = os.path.join(data_root(), "sf0.001")
    rows = jobs.visits_with_names(spark, folder).collect()
    assert len(rows) == len({r.source_row for r in rows}) == spark.read.schema(schemas.ACCESS_LOG).parquet(f"{folder}/access_log.parquet").count()
    last = {}
    for r in rows:
        last[r.course_id] = max(last.get(r.course_id, (0, "")), (r.enter_ms, r.course_name or ""))
    assert {(c, name) for c, (_, name) in last.items() if name} == {tuple(r) for r in jobs.latest_course_names(spark, folder).collect()}
