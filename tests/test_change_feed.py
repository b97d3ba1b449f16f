"""Syncs into a kept store: they end where a single sync ends, and their changes add up."""

from __future__ import annotations

import os
from collections import Counter

from oracle import assert_same_rows, data_root

from learnlytics.plans import jobs, sync
from learnlytics.session import new_work_dir
from learnlytics.sources.tables import TableFolder


def test_kept_tables_equal_those_of_a_single_sync(spark):
    t = TableFolder(spark, os.path.join(data_root(), "sf0.001"))
    early, whole = jobs._daily_exports(t, "2024-9-1")
    before = sync.Store.first_run(t.users, t.student_works)
    kept, _ = sync.repeated_sync([early, whole], before, new_work_dir(spark, "test-kept"))
    single, _ = sync.sync_all(whole, before, new_work_dir(spark, "test-single"))
    for name in sync.STORED_TABLES:
        assert_same_rows([tuple(r) for r in kept.read(name).collect()], [tuple(r) for r in single[name].table.collect()])


def test_syncing_the_same_exports_again_does_not_read_them_again(spark):
    t = TableFolder(spark, os.path.join(data_root(), "sf0.001"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    exports = sync.Exports(*[rows.mapInArrow(counted, rows.schema) for rows in (t.users_export, t.access_log, t.works_export)])
    kept = sync.keep_store(sync.Store.first_run(t.users, t.student_works), new_work_dir(spark, "test-again"))
    first = sync.sync_into(exports, kept, new_work_dir(spark, "test-again-rejected"))
    once = read.value
    second = sync.sync_into(exports, kept, new_work_dir(spark, "test-again-rejected"))
    assert read.value == once > 0
    assert first["enrollment", "inserted"] == second["enrollment", "unchanged"] > 0
    assert first["student_works", "rejected"] == second["student_works", "rejected"]


def test_feed_has_the_rows_that_the_syncs_count(spark):
    folder = os.path.join(data_root(), "sf0.001")
    feed = jobs.sync_change_feed(spark, folder).collect()
    counted = {(r.run, r.table_name, r.action): r.rows for r in jobs.repeated_sync(spark, folder).collect()
               if r.action in ("inserted", "updated") and r.rows}
    assert Counter((r.run, r.table_name, r.action) for r in feed) == counted
    assert len({r[:6] for r in map(tuple, feed)}) == len(feed) and {r.run for r in feed} == {1, 2}
    for r in feed:
        assert r.changed_columns == sorted(r.changed_columns) and bool(r.changed_columns) == (r.action == "updated")
    assert {c for r in feed if r.table_name == "student_works" for c in r.changed_columns} <= {"attachment", "submit_time"}
