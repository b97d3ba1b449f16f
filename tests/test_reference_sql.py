"""Every job with reference SQL returns exactly the rows the SQL states, on two data sets."""

from __future__ import annotations

import os

import pytest

from oracle import assert_same_rows, data_root, duckdb_views
from learnlytics.plans import jobs
from learnlytics.plans.reference_sql import reference_sql

SQL = reference_sql()
# The regular tables and a copy with extra nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {f: duckdb_views(os.path.join(data_root(), f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, connections, name, folder):
    frame = getattr(jobs, name)(spark, os.path.join(data_root(), folder))
    cursor = connections[folder].execute(SQL[name])
    expected = cursor.fetchall()
    assert [d[0] for d in cursor.description] == frame.columns
    actual = [tuple(r) for r in frame.collect()]
    assert_same_rows(actual, expected)
