"""Streaming jobs end where one batch run over all input ends, across stops, restarts and late files."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows
from learnlytics import schemas
from learnlytics.operators import features, names
from learnlytics.plans import sync as batch_sync
from learnlytics.sources.keyed_store import KeyedStore
from learnlytics.streaming import queries, sync


def visit(source_row, user, course, course_name, klass, activity, kind, enter_ms, duration, activity_name=None):
    return (source_row, user, course, course_name, klass, f"Class {klass}", activity,
            activity_name or f"Activity {activity}", kind, enter_ms, duration)


# Three files of visits in source_row order; the third arrives late (older visit times).
FILES = [
    [visit(1, 7, 1, "Intro", 10, 100, "video", 1_000, 300), visit(2, 7, 1, "Intro", 10, 100, "video", 2_000, 400),
     visit(3, 8, 1, "Intro", 10, 101, "assignment", 3_000, 3)],
    [visit(4, 8, 1, "Intro to Data", 10, 100, "video", 9_000, 120), visit(5, 9, 2, "undefined", 20, 200, "video",
                                                                           9_500, 60),
     visit(6, 7, 1, "Intro to Data", 10, 102, "discussion", 9_800, 900)],
    [visit(7, 9, 2, "Stats", 20, 200, "video", 500, 45), visit(8, 7, 1, "Old name", 10, 100, "video", 100, 30),
     visit(9, 8, 1, "Intro", 11, 103, "page", 50, None)],
]


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="learnlytics-stream-test-")


def land(spark, folder, rows, schema=schemas.ACCESS_LOG):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def whole_log(spark):
    return spark.createDataFrame([r for f in FILES for r in f], schemas.ACCESS_LOG)


def test_course_names_late_file_never_undoes_a_rename(spark, work):
    landing = f"{work}/landing"
    for rows in FILES[:2]:
        land(spark, landing, rows)
    queries.keep_course_names(spark, landing, f"{work}/store", f"{work}/checkpoint")
    land(spark, landing, FILES[2])
    store = queries.keep_course_names(spark, landing, f"{work}/store", f"{work}/checkpoint")
    got = [tuple(r) for r in queries.course_names(store).collect()]
    assert sorted(got) == [(1, "Intro to Data"), (2, "Stats")]
    assert_same_rows(got, [tuple(r) for r in names.latest_course_names(whole_log(spark)).collect()])


def test_enrollment_pairs_written_once(spark, work):
    landing, table = f"{work}/landing", f"{work}/enrollment"
    land(spark, landing, FILES[0])
    queries.keep_enrollment(spark, landing, table, f"{work}/checkpoint")
    for rows in FILES[1:]:
        land(spark, landing, rows)
    queries.keep_enrollment(spark, landing, table, f"{work}/checkpoint")
    got = [tuple(r) for r in spark.read.parquet(table).collect()]
    assert len(got) == len(set(got))
    assert_same_rows(got, [tuple(r) for r in names.extract_enrollment(whole_log(spark)).collect()])


def test_learner_features_stream_equals_batch(spark, work):
    landing = f"{work}/landing"
    lengths = spark.createDataFrame([(1, 100, 500), (2, 200, 100)], schemas.VIDEO_LENGTHS)
    land(spark, landing, FILES[0])
    queries.keep_learner_features(spark, landing, lengths, f"{work}/store", f"{work}/checkpoint")
    for rows in FILES[1:]:
        land(spark, landing, rows)
    store = queries.keep_learner_features(spark, landing, lengths, f"{work}/store", f"{work}/checkpoint")
    got = [tuple(r) for r in queries.learner_features_of(store).collect()]
    expected = [tuple(r) for r in features.learner_features(whole_log(spark), lengths).collect()]
    assert_same_rows(got, expected)


def test_a_batch_that_comes_again_changes_nothing(spark, work):
    store = KeyedStore(spark, work, sync.STATE, buckets=2)
    log = spark.createDataFrame(FILES[0], schemas.ACCESS_LOG).withColumn("export", F.lit("access_log"))
    batch = log
    for name in ("users_export", "works_export"):
        batch = batch.unionByName(spark.createDataFrame([], sync.EXPORTS[name]).withColumn("export", F.lit(name)), allowMissingColumns=True)
    for batch_id in (0, 0, 1):
        # A replay can also meet a store that was opened anew.
        sync.sync_batch(store, batch, batch_id)
        store = KeyedStore(spark, work, sync.STATE)
        assert (store.batch, store.version, store.buckets) == (batch_id, batch_id, 2)
    assert store.changes("courses").count() == 1 and store.changes("enrollment", run=1).count() == 0
    assert [tuple(r) for r in store.read("courses").select("course_id", "course_name").collect()] == [(1, "Intro")]


def test_incremental_sync_accepts_a_work_once_its_enrolment_arrives(spark, work):
    t0 = datetime(2024, 3, 1, 9)
    # Made-up accounts and works for the test.
    users = spark.createDataFrame([(7, "ann", None, None, "Ann", "a@x", None)], schemas.USERS)
    stored_works = spark.createDataFrame([(7, 10, 100, "old.pdf", None, t0, "same", t0)], schemas.STUDENT_WORKS)
    exports = {
        "users_export": [[(1, 7, "ann", "1", "S7", "Ann", "new@x", None)], [(2, 9, "cy", None, None, "Cy", None, None)],
                         [(3, 7, None, None, None, None, None, None)]],
        "access_log": FILES,
        "works_export": [[(1, 9, 20, 200, "w9.pdf", t0), (2, 7, 10, 100, "new.pdf", datetime(2024, 3, 2))],
                         [(3, 7, 10, 100, "older.pdf", datetime(2024, 2, 1))],
                         [(4, 8, 11, 103, "p.pdf", t0), (5, 7, 99, 100, "nowhere.pdf", t0)]],
    }
    landing = {name: f"{work}/landing/{name}" for name in exports}
    for part in (0, 1, 2):
        for name, files in exports.items():
            land(spark, landing[name], files[part], sync.EXPORTS[name])
        if part == 0:
            # user 9 only enrols with the second log file; stop here and restart later
            sync.incremental_sync(spark, landing, f"{work}/store", f"{work}/checkpoint", users, stored_works)
    store = sync.incremental_sync(spark, landing, f"{work}/store", f"{work}/checkpoint", users, stored_works)
    streamed = sync.stored_tables(store)

    everything = {name: spark.createDataFrame([r for f in files for r in f], sync.EXPORTS[name])
                  for name, files in exports.items()}
    batch_exports = batch_sync.Exports(everything["users_export"], everything["access_log"],
                                       everything["works_export"])
    results, _ = batch_sync.sync_all(batch_exports, batch_sync.Store.first_run(users, stored_works), f"{work}/batch")
    for name in batch_sync.STORED_TABLES:
        assert_same_rows([tuple(r) for r in streamed[name].collect()],
                         [tuple(r) for r in results[name].table.collect()])
    works = {(r.user_id, r.class_id, r.activity_id): r for r in streamed["student_works"].collect()}
    assert works[(9, 20, 200)].attachment == "w9.pdf"
    assert works[(7, 10, 100)].attachment == "new.pdf" and works[(7, 10, 100)].self_check == "same"
    assert (7, 99, 100) not in works
    assert [r.reason for r in sync.rejected_works(store).collect()] == ["unknown_class"]
    assert streamed["users"].filter(F.col("user_id") == 7).collect()[0].email == "new@x"


def test_many_small_files_are_synced_in_one_batch(spark, work):
    landing = {name: f"{work}/landing/{name}" for name in sync.EXPORTS}
    for name, schema in sync.EXPORTS.items():
        for rows in FILES if name == "access_log" else [[]]:
            land(spark, landing[name], rows, schema)
    empty = (spark.createDataFrame([], schemas.USERS), spark.createDataFrame([], schemas.STUDENT_WORKS))
    store = sync.incremental_sync(spark, landing, f"{work}/store", f"{work}/checkpoint", *empty)
    assert store.batch == 0 and store.read("enrollment").count() == 4
    one_by_one = sync.incremental_sync(spark, landing, f"{work}/store-2", f"{work}/checkpoint-2", *empty, files_per_batch=1)
    assert one_by_one.batch == 2
    for name, table in sync.stored_tables(one_by_one).items():
        assert_same_rows([tuple(r) for r in table.collect()], [tuple(r) for r in sync.stored_tables(store)[name].collect()])


def test_many_small_files_update_the_features_once(spark, work):
    lengths = spark.createDataFrame([(1, 100, 500), (2, 200, 100)], schemas.VIDEO_LENGTHS)
    for rows in FILES:
        land(spark, f"{work}/landing", rows)
    store = queries.keep_learner_features(spark, f"{work}/landing", lengths, f"{work}/store", f"{work}/checkpoint")
    assert store.batch == 0
    assert_same_rows([tuple(r) for r in queries.learner_features_of(store).collect()],
                     [tuple(r) for r in features.learner_features(whole_log(spark), lengths).collect()])


def test_many_small_files_read_the_stored_enrolment_once(spark, work, monkeypatch):
    for rows in FILES:
        land(spark, f"{work}/landing", rows)
    appended, append_new = [], queries.append_new
    monkeypatch.setattr(queries, "append_new", lambda *args: appended.append(append_new(*args)))
    queries.keep_enrollment(spark, f"{work}/landing", f"{work}/enrollment", f"{work}/checkpoint")
    assert len(appended) == 1 and appended[0].count() == 4
