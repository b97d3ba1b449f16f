"""Date and time expressions that never depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The zero point of epoch milliseconds as a wall-clock time.
EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def date_to_epoch_ms(text: str) -> int:
    """UTC midnight of a ``yyyy-M-d`` date (zero padding optional) in epoch ms."""
    year, month, day = (int(part) for part in text.strip().split("-"))
    return int(datetime(year, month, day, tzinfo=timezone.utc).timestamp() * 1000)


def epoch_ms_of_date_text(column: Column) -> Column:
    """Column form of :func:`date_to_epoch_ms` for ``yyyy-M-d`` text."""
    return epoch_ms_of_wall_clock(F.to_timestamp_ntz(column, F.lit("yyyy-M-d")))


def epoch_ms_of_wall_clock(ntz: Column) -> Column:
    """Epoch milliseconds of a UTC wall-clock time."""
    return F.timestamp_diff("MILLISECOND", F.expr(EPOCH_NTZ), ntz)


def epoch_ms_to_wall_clock(ms: Column, tz: str = "UTC") -> Column:
    """Wall-clock time (``timestamp_ntz``) in zone ``tz`` at an epoch-ms instant."""
    utc_wall = F.timestamp_add("MILLISECOND", ms, F.expr(EPOCH_NTZ))
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def iso_text(ntz: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text of a wall-clock time, fractions cut off.

    A cast to string is used rather than ``date_format``, because the latter
    shifts values that fall in the session zone's daylight-saving gap.
    """
    return F.overlay(F.substring(ntz.cast("string"), 1, 19), F.lit("T"), 11, 1)


def iso_week(ts: Column) -> Column:
    """ISO 8601 week number (Monday start, week 1 holds the first Thursday)."""
    return F.weekofyear(ts)


def iso_year(ts: Column) -> Column:
    """The year an ISO 8601 week belongs to."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("int")
