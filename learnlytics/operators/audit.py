"""Faulty rows of the platform exports and teacher files, for a look before a sync."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.tables import write_new_table
from .clean import ACTIVITY_NAME_PLACEHOLDER, COURSE_NAME_PLACEHOLDER


def repeated_rows(table: DataFrame) -> DataFrame:
    """Rows that another with a smaller ``source_row`` equals in all else.

    Only rows whose hash is found twice are compared, so the others are never moved whole.  Copies are counted before
    anything is joined, so a row that is repeated very often costs no more than others.
    """
    columns = [c for c in table.columns if c != "source_row"]
    hashed = table.withColumn("_hash", F.xxhash64(*columns))
    twice = write_new_table(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash"),
                            new_work_dir(table.sparkSession, "repeated-hashes"))
    table = hashed.join(twice, "_hash", "left_semi").select(*table.columns)
    copied = table.groupBy(*columns).agg(F.min("source_row").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    copied = copied.select("_first", *[F.col(c).alias(f"_{c}") for c in columns])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    return table.join(copied, same & (F.col("source_row") > F.col("_first")), "left_semi")


def _sharing(table: DataFrame, key: Column, value: Column) -> DataFrame:
    """Rows whose ``key`` stands with more than one ``value``; a NULL value differs from all others."""
    keyed = table.withColumn("_key", key).withColumn("_value", value)
    shared = keyed.groupBy("_key").agg(F.min("_value").alias("_low"), F.max("_value").alias("_high"), F.count("_value").alias("_known"),
                                       F.count(F.lit(1)).alias("_n"))
    return keyed.join(shared.filter((F.col("_low") < F.col("_high")) | ((F.col("_known") > 0) & (F.col("_known") < F.col("_n")))), "_key", "left_semi")


def export_audit(access_log: DataFrame, works_export: DataFrame, users_export: DataFrame, video_lengths: DataFrame, syllabus: DataFrame,
                 roster: DataFrame) -> DataFrame:
    """(table_name, source_row, rule): one row for each rule that a row breaks."""
    tables = {"access_log": access_log, "works_export": works_export, "users_export": users_export, "video_lengths": video_lengths,
              "syllabus": syllabus, "roster": roster}
    placeholder = (F.col("course_name") == COURSE_NAME_PLACEHOLDER) | (F.col("activity_name") == ACTIVITY_NAME_PLACEHOLDER)
    visited = access_log.select("course_id", "activity_id").distinct()
    named = users_export.filter("user_name is not null")
    broken = [(name, "repeated", repeated_rows(table)) for name, table in tables.items()] + [
        ("access_log", "placeholder_name", access_log.filter(placeholder)),
        ("works_export", "no_submit_time", works_export.filter("submit_time is null")),
        ("users_export", "no_user_name", users_export.filter("user_name is null")),
        ("users_export", "shared_user_name", _sharing(named, F.lower(F.rtrim("user_name")), F.col("user_id"))),
        ("video_lengths", "no_length", video_lengths.filter("coalesce(length_s, 0) = 0")),
        ("video_lengths", "conflicting_length", _sharing(video_lengths, F.col("activity_id"), F.col("length_s"))),
        ("syllabus", "never_visited", syllabus.join(visited, ["course_id", "activity_id"], "left_anti")),
        ("roster", "no_name", roster.filter("name is null"))]
    return reduce(DataFrame.unionByName, [rows.select(F.lit(name).alias("table_name"), "source_row", F.lit(rule).alias("rule"))
                                          for name, rule, rows in broken])
