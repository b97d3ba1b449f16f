"""Helpers for comparing Spark results with DuckDB reference queries."""

from __future__ import annotations

import math
import os
from datetime import datetime

TABLE_NAMES = [
    "access_log", "works_export", "users_export", "users", "student_works", "solutions", "user_roles",
    "solution_edits", "self_check_answers", "video_lengths", "syllabus", "roster",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_views(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes, datetime)):
        return value.item()
    return value


def _sort_key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9):
    """Equal multisets of rows; doubles compared with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None and math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), \
                    (ra, re_)
            else:
                assert va == ve, (ra, re_)
