"""The forecast of works still to come: better than the mean of the class, and blind to what it forecasts."""

from __future__ import annotations

import os

import pytest
from oracle import data_root
from pyspark.sql import functions as F

from learnlytics import schemas
from learnlytics.functions.time import epoch_ms_to_wall_clock
from learnlytics.operators.forecast import completion_forecast
from learnlytics.plans import jobs


def test_errors_are_smaller_than_those_of_the_class_mean(spark):
    rows = jobs.completion_forecast(spark, os.path.join(data_root(), "sf0.01")).collect()
    by_class: dict[int, list[int]] = {}
    for r in rows:
        by_class.setdefault(r.class_id, []).append(r.later_works)
        assert 0 <= r.predicted_works < 1000
    of_mean = sum(sum((x - sum(own) / len(own)) ** 2 for x in own) for own in by_class.values())
    assert len(rows) > 1000 and sum((r.predicted_works - r.later_works) ** 2 for r in rows) < of_mean


def test_forecast_knows_nothing_of_what_the_student_does_later(spark):
    folder = os.path.join(data_root(), "sf0.001")
    log, works = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("access_log", "student_works"))
    first, last = log.agg(F.min("enter_ms"), F.max("enter_ms")).first()
    as_of = (first + last) // 2
    before = {(r.class_id, r.user_id): r for r in completion_forecast(log, works, as_of).collect()}
    student = max(before.values(), key=lambda r: (r.later_works, r.user_id)).user_id
    later = (F.col("user_id") == student) & (F.col("submit_time") >= epoch_ms_to_wall_clock(F.lit(as_of), "UTC"))
    visits_later = (F.col("user_id") == student) & (F.col("enter_ms") >= as_of)
    changed = {(r.class_id, r.user_id): r for r in completion_forecast(log.filter(~visits_later), works.filter(~F.coalesce(later, F.lit(False))), as_of).collect()}
    own = [key for key in before if key[1] == student]
    assert own and all(changed[key].predicted_works == pytest.approx(before[key].predicted_works, abs=1e-9) for key in own)
    assert any(changed[key].later_works < before[key].later_works for key in own)
    assert any(abs(changed[key].predicted_works - before[key].predicted_works) > 1e-6 for key in before if key not in own)


def test_few_students_and_empty_tables(spark):
    log = spark.createDataFrame([(1, 7, 1, "C", 1, "K", 5, "a", "assignment", 1000, None), (2, 8, 1, "C", 1, "K", 5, "a", "video", 9000, 60)], schemas.ACCESS_LOG)
    works = spark.createDataFrame([], schemas.STUDENT_WORKS)
    assert [tuple(r) for r in completion_forecast(log, works, 5000).collect()] == [(1, 7, 0.0, 0)]
    assert completion_forecast(log.limit(0), works, 0).count() == 0
