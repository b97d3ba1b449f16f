"""The store of keyed tables against a dictionary: merges, late rows, removals, folding, undoing and lost runs."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

from learnlytics.sources.keyed_store import KeyedStore

TABLES = {"t": ("k long, v string, at long, note string", ["k"])}


@pytest.fixture()
def store_at(spark):
    root = tempfile.mkdtemp(prefix="learnlytics-store-test-")
    schema = spark.createDataFrame([], TABLES["t"][0]).schema
    return lambda **options: KeyedStore(spark, root, {"t": (schema, ["k"])}, buckets=4, **options)


def rows(store, **options):
    return {r.k: (r.v, r["at"], r.note) for r in store.read("t", **options).collect()}


def test_runs_equal_a_dictionary_whenever_changes_are_folded_in(spark, store_at):
    pick = random.Random(3)
    want = {k: (f"v{k}", 0, "kept") for k in range(12)}
    store = store_at(most_pending=2)
    store.load("t", spark.createDataFrame([(k, *v) for k, v in want.items()], TABLES["t"][0]))
    store.commit()
    for run in range(1, 7):
        given = {pick.randrange(20): (pick.choice(["a", "b", None]), pick.randrange(run + 2), pick.random() < 0.2) for _ in range(6)}
        frame = spark.createDataFrame([(k, *v) for k, v in given.items()], "k long, v string, at long, drop boolean")
        counts = store.merge("t", frame, ["v", "at"], ["at"], F.col("drop"))
        before = dict(want)
        for k, (v, at, drop) in given.items():
            if drop:
                want.pop(k, None)
            elif k not in want:
                want[k] = (v, at, None)
            elif at > want[k][1]:
                want[k] = (v, at, want[k][2])
        assert counts["inserted"] == len(want.keys() - before.keys()) and counts["removed"] == len(before.keys() - want.keys())
        assert sum(counts.values()) == len(given)
        # The open run shows in its own store only.
        assert rows(store) == want and rows(store_at()) == before
        store.commit()
        # Another process finds the same, folded or not.
        store = store_at(most_pending=2)
        assert rows(store) == want
        changed = {r.k: r for r in store.changes("t", run=run).collect()}
        assert changed.keys() == {k for k in before.keys() | want.keys() if before.get(k) != want.get(k)}
        assert all((r.old and (r.old.v, r.old["at"], r.old.note)) == before.get(k) for k, r in changed.items())
    assert len(store._of("t", "folded")) > 0
    before = rows(store)
    store.merge("t", spark.createDataFrame([(1, "z", 99, False), (50, "new", 1, False), (2, None, None, True)], frame.schema), ["v", "at"], gone=F.col("drop"))
    store.commit()
    assert rows(store) != before
    store.undo()
    assert rows(store) == before == rows(store_at())


def test_only_touched_buckets_are_written_again(spark, store_at):
    store = store_at(most_pending=0)
    store.load("t", spark.range(100).selectExpr("id as k", "'x' as v", "0L as at", "'' as note"))
    store.commit()
    first = store._of("t", "base")[0]
    store.merge("t", spark.createDataFrame([(5, "y")], "k long, v string"), ["v"])
    store.commit()
    old, new = store._of("t", "base")
    assert old.folder == first.folder and len(old.buckets) == 3 and len(new.buckets) == 1
    assert rows(store)[5] == ("y", 0, "") and len(rows(store)) == 100
    assert rows(store, buckets=list(new.buckets)).keys() | rows(store, buckets=list(old.buckets)).keys() == set(range(100))


def test_a_run_that_fails_leaves_nothing(spark, store_at):
    store = store_at()
    assert rows(store) == {}
    store.merge("t", spark.createDataFrame([(1, "lost")], "k long, v string"), ["v"])
    again = store_at()
    assert again.version == -1 and rows(again) == {}
    again.merge("t", spark.createDataFrame([(1, "kept")], "k long, v string"), ["v"])
    again.commit(batch=7)
    assert rows(store_at()) == {1: ("kept", None, None)} and store_at().batch == 7
