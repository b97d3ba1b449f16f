"""Queries over large logs and files move, sort and hold no more than they must."""

from __future__ import annotations

import os
import tempfile

import pytest
from learnlytics.operators import audit, names, online, parts


def plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_small_tables(spark):
    """Spark takes every table for a large one."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_online_peaks_of_a_long_log_are_found_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_TASK", 2)
    # Every user stays for 90 minutes and comes an hour after the one before, the last ones past midnight.
    visits = spark.createDataFrame([(u % 2, u, u * 3_600_000, 5400.0) for u in range(30)],
                                   "class_id long, user_id long, enter_ms long, duration_s double")
    peaks = online.online_peaks(visits)
    assert "REPARTITION_BY_NUM" in plan(peaks)
    day = 86_400_000
    assert {(r.class_id, r.day.day, r.peak_users, r.peak_ms) for r in peaks.collect()} == {
        (None, 1, 2, 3_600_000), (None, 2, 2, day), (0, 1, 1, 0), (0, 2, 1, day), (1, 1, 1, 3_600_000), (1, 2, 1, day)}


def test_the_log_is_digested_without_sorting_it(spark):
    log = spark.createDataFrame([(1, 2, 3, "old", "c", "a", "video", 5), (1, 2, 3, "new", "c", None, "video", 9)],
                                "course_id long, class_id long, activity_id long, course_name string, class_name string, activity_name string, "
                                "activity_type string, enter_ms long")
    digest = names.log_digest(log)
    assert "HashAggregate" in [line for line in plan(digest).splitlines() if "Aggregate" in line][-1]
    row = digest.first()
    assert (row.course_w.course_name, row.activity_w.activity_name, row.activity_w.enter_ms) == ("new", "a", 5)


def test_only_rows_with_a_repeated_hash_are_compared(spark):
    table = spark.createDataFrame([(1, "a", None), (2, None, "a"), (3, "a", None), (4, "b", "b"), (5, "a", None)], "source_row long, x string, y string")
    rows = audit.repeated_rows(table)
    assert "_hash" in plan(rows)
    assert sorted(r.source_row for r in rows.collect()) == [3, 5]
