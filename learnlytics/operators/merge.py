"""Change detection and keyed merges of a stored table with new rows.

Parquet tables cannot be updated in place, so a merge computes the whole new
table as one outer join of the store with the candidates (one row per key on
each side) and the caller writes it to a new location.  A match marker on
each side, not ``coalesce``, decides which value wins, so an update can set a
value to NULL.  Every merged row carries an ``action``: ``inserted``,
``updated``, ``unchanged`` (had a candidate with equal values) or ``kept``
(no candidate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import null_safe_differs


def detect_changes(incoming: DataFrame, existing: DataFrame, columns: list[str]) -> DataFrame:
    """Incoming rows with no equal stored row on ``columns``; NULL equals NULL."""
    condition = None
    for c in columns:
        term = incoming[c].eqNullSafe(existing[c])
        condition = term if condition is None else condition & term
    return incoming.join(existing, condition, "left_anti")


def upsert_rows(store: DataFrame, candidates: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Insert absent keys, overwrite ``columns`` of present keys, keep all else.

    ``store`` and ``candidates`` must each hold at most one row per key.  The
    result has the store's columns plus ``action``; store columns that are not
    in ``columns`` stay as stored and are NULL on inserted rows.
    """
    new = candidates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_cand", F.lit(True))
    old = store.withColumn("_stored", F.lit(True))
    joined = old.join(new, keys, "full_outer")
    differs = null_safe_differs([F.col(c) for c in columns], [F.col(f"_new_{c}") for c in columns])
    action = (F.when(F.col("_stored").isNull(), "inserted")
              .when(F.col("_cand").isNull(), "kept")
              .when(differs, "updated")
              .otherwise("unchanged"))
    joined = joined.withColumn("action", action)
    take_new = F.col("action").isin("inserted", "updated")
    out = []
    for c in store.columns:
        if c in columns:
            out.append(F.when(take_new, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out, "action")


def find_changes(store: DataFrame, candidates: DataFrame, keys: list[str], columns: list[str],
                 newer: list[str] | None = None) -> DataFrame:
    """What ``candidates(keys, columns, gone)``, one row per key, would change of the stored rows.

    One row per candidate: the row as it will be, ``old`` as it is stored (NULL if it isn't) and the ``action``:
    ``inserted``, ``updated``, ``removed`` or ``unchanged``.  With ``newer``, a stored row gives way only to greater values of these
    columns, or to any if it has NULL in the first of them.
    """
    new = candidates.select(*keys, F.struct(*columns, "gone").alias("new"))
    joined = new.join(store.select(*keys, F.struct(*store.columns).alias("old")), keys, "left")
    old, new = F.col("old"), F.col("new")
    changed = null_safe_differs([old[c] for c in columns], [new[c] for c in columns]) if columns else F.lit(False)
    if newer:
        changed &= old[newer[0]].isNull() | (F.struct(*[new[c] for c in newer]) > F.struct(*[old[c] for c in newer]))
    action = (F.when(new["gone"], F.when(old.isNotNull(), "removed").otherwise("unchanged")).when(old.isNull(), "inserted")
              .when(changed, "updated").otherwise("unchanged"))
    row = [F.col(c) if c in keys else (new[c] if c in columns else old[c]).alias(c) for c in store.columns]
    return joined.select(*row, "old", action.alias("action"))


def update_rows(store: DataFrame, updates: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Overwrite ``columns`` of stored rows that have an update; insert nothing.

    ``updates`` holds at most one row per key.  Adds ``action``: ``updated``
    for matched rows, ``kept`` for the others.
    """
    new = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_match", F.lit(True))
    joined = store.join(new, keys, "left")
    matched = F.col("_match").isNotNull()
    out = [F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
           for c in store.columns]
    return joined.select(*out, F.when(matched, "updated").otherwise("kept").alias("action"))
