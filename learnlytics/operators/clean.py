"""Filters and projections that clean raw exports.

All are narrow transformations (no shuffle) except :func:`normalize_works`,
which keeps one row per work key with a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_not_value, latest_of, zero_if_null
from ..functions.time import date_to_epoch_ms

# Placeholder names the platform writes in place of a missing name.
COURSE_NAME_PLACEHOLDER = "undefined"
ACTIVITY_NAME_PLACEHOLDER = "[object Object]"

# Visits this short or shorter (seconds) do not count for scoring.
MIN_VISIT_SECONDS = 5

USER_ATTRIBUTES = ["user_name", "phone", "ssid", "real_name", "email", "registered_at"]
WORK_KEY = ["user_id", "class_id", "activity_id"]


def clean_visits(log: DataFrame, course_id: int | None = None, class_id: int | None = None,
                 min_seconds: int = MIN_VISIT_SECONDS) -> DataFrame:
    """Visits that count: strictly longer than ``min_seconds``, optionally one course and class.

    A NULL duration never counts.  Repeated rows are kept, each a visit.
    """
    condition = F.col("duration_s") > F.lit(min_seconds)
    if course_id is not None:
        condition = condition & (F.col("course_id") == F.lit(course_id))
    if class_id is not None:
        condition = condition & (F.col("class_id") == F.lit(class_id))
    return log.filter(condition)


def drop_placeholder_names(log: DataFrame, course_placeholder: str = COURSE_NAME_PLACEHOLDER,
                           activity_placeholder: str = ACTIVITY_NAME_PLACEHOLDER) -> DataFrame:
    """Remove rows whose course or activity name is exactly a placeholder; NULL names stay."""
    return log.filter(is_not_value("course_name", course_placeholder)
                      & is_not_value("activity_name", activity_placeholder))


def export_window(log: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Visits with ``start <= enter_ms < end``, the dates ``yyyy-M-d`` at UTC midnight.

    The range applies only when both ends are given, as the export request does.
    The bounds are literals, so the filter reaches the Parquet scan; a log
    written by date (``visit_date``, see
    :func:`~learnlytics.sources.tables.write_log_by_date`) is also pruned to
    the folders of those dates.
    """
    if start is None or end is None:
        return log
    lo, hi = date_to_epoch_ms(start), date_to_epoch_ms(end)
    condition = (F.col("enter_ms") >= F.lit(lo)) & (F.col("enter_ms") < F.lit(hi))
    if "visit_date" in log.columns:
        first, after = (F.to_date(F.lit(d), "yyyy-M-d") for d in (start.strip(), end.strip()))
        condition = condition & (F.col("visit_date") >= first) & (F.col("visit_date") < after)
    return log.filter(condition)


def fill_counts(frame: DataFrame, columns: list[str]) -> DataFrame:
    """Counts left NULL by an outer join become 0 (bigint); other columns unchanged."""
    return frame.select(*[zero_if_null(c) if c in columns else F.col(c) for c in frame.columns])


def lookup_by_key(table: DataFrame, keys, on: str | list[str]) -> DataFrame:
    """Rows of ``table`` whose key is in ``keys``: a list of values, or a DataFrame of keys.

    A list becomes an ``isin`` filter (pushed into the scan); a DataFrame of
    keys becomes a semi join, which never duplicates a row.
    """
    if isinstance(keys, DataFrame):
        columns = [on] if isinstance(on, str) else list(on)
        return table.join(keys.select(*columns).distinct(), columns, "left_semi").select(*table.columns)
    return table.filter(F.col(on).isin(list(keys)))


def normalize_users(raw: DataFrame) -> DataFrame:
    """Users export rows that carry a user name, every value kept as stored text."""
    columns = [c for c in ["source_row", "user_id"] + USER_ATTRIBUTES if c in raw.columns]
    return raw.filter(F.col("user_name").isNotNull()).select(
        *[F.col(c).cast("long") if c in ("source_row", "user_id") else F.col(c).cast("string") for c in columns])


def latest_user_rows(users: DataFrame) -> DataFrame:
    """One export row per user id: the one with the greatest ``source_row``."""
    value = F.struct(*[F.col(c) for c in USER_ATTRIBUTES])
    return (users.groupBy("user_id")
            .agg(latest_of(value, F.col("source_row")).alias("v"), F.max("source_row").alias("source_row"))
            .select("source_row", "user_id", *[F.col(f"v.{c}").alias(c) for c in USER_ATTRIBUTES]))


def normalize_works(raw: DataFrame) -> DataFrame:
    """One works-export row per (user, class, activity): the latest submission.

    Latest means the greatest ``submit_time`` with NULL earliest, ties to the
    greatest ``source_row``.  A partial aggregate, so resubmissions collapse
    map-side before the shuffle.
    """
    rest = [c for c in raw.columns if c not in WORK_KEY]
    value = F.struct(*[F.col(c) for c in rest])
    order = [F.col("submit_time").isNotNull(), F.col("submit_time"), F.col("source_row")]
    latest = raw.groupBy(*WORK_KEY).agg(latest_of(value, *order).alias("v"))
    return latest.select(*[F.col(f"v.{c}").alias(c) if c in rest else F.col(c) for c in raw.columns])
