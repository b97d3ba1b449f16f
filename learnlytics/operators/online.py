"""How many users are online at once, and when that is most.

A user's overlapping visits are first joined into stretches, each of which adds one
user when it begins and takes one away when it ends.  The running sum is taken hour by
hour and starts from the sum of the hours before, so that neither the
whole platform nor a large class passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_ms_to_wall_clock
from ..session import new_work_dir
from ..sources.tables import write_new_table
from .parts import in_small_parts

HOUR_MS, DAY_MS = 3_600_000, 86_400_000


def online_stretches(visits: DataFrame, scope: list[str]) -> DataFrame:
    """(scope, user_id, start_ms, end_ms): the times that each user spends online without a gap."""
    spans = visits.select(*scope, "user_id", F.col("enter_ms").alias("start_ms"), (F.col("enter_ms") + 1000 * F.col("duration_s")).alias("end_ms"))
    own = Window.partitionBy(*scope, "user_id").orderBy("start_ms", "end_ms")
    reach = F.max("end_ms").over(own.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(reach.isNull() | (F.col("start_ms") > reach), 1).otherwise(0)
    numbered = spans.withColumn("_fresh", fresh).withColumn("_stretch", F.sum("_fresh").over(own.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*scope, "user_id", "_stretch").agg(F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms")).drop("_stretch")


def online_peaks(visits: DataFrame) -> DataFrame:
    """(class_id, day, peak_users, peak_ms) of every class, and of the platform as class_id NULL, for the UTC days with a new visit.

    ``peak_ms`` is the first millisecond of the day with that many users online; those who came the day before count.
    """
    spark, count = visits.sparkSession, visits.count()
    days = visits.select("class_id", F.floor(F.col("enter_ms") / DAY_MS).alias("day")).distinct()
    days = write_new_table(days.unionByName(days.select(F.lit(None).cast("long").alias("class_id"), "day").distinct()), new_work_dir(spark, "visited-days"))
    visits = in_small_parts(visits.select("class_id", "user_id", "enter_ms", "duration_s"), "user_id", count=count)
    classes = online_stretches(visits, ["class_id"])
    platform = online_stretches(visits, []).withColumn("class_id", F.lit(None).cast("long"))
    changes = classes.unionByName(platform).select("class_id", F.inline(F.array(
        F.struct(F.col("start_ms").alias("ms"), F.lit(1).alias("users")), F.struct(F.col("end_ms").alias("ms"), F.lit(-1).alias("users")))))
    # At midnight nothing changes, but a new day may begin with its peak.
    midnights = days.select("class_id", (F.col("day") * DAY_MS).alias("ms"), F.lit(0).alias("users"))
    changes = changes.unionByName(midnights).withColumn("hour", F.floor(F.col("ms") / HOUR_MS))
    moments = write_new_table(in_small_parts(changes, "class_id", "hour", count=count).groupBy("class_id", "hour", "ms").agg(
        F.sum("users").alias("users")), new_work_dir(spark, "moments"))
    # Each hour begins with those who are online from the hours before.
    before = Window.partitionBy("class_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    begins = moments.groupBy("class_id", "hour").agg(F.sum("users").alias("users")).select(
        "class_id", "hour", (F.col("hour") * HOUR_MS - 1).alias("ms"), F.coalesce(F.sum("users").over(before), F.lit(0)).alias("users"))
    within = Window.partitionBy("class_id", "hour").orderBy("ms").rowsBetween(Window.unboundedPreceding, 0)
    online = (in_small_parts(moments.unionByName(begins), "class_id", "hour", count=count).withColumn("users", F.sum("users").over(within))
              .filter(F.col("ms") >= F.col("hour") * HOUR_MS))
    # The window leaves the rows in order of their hours, so these are summed up before the days.
    hours = online.groupBy("class_id", "hour").agg(F.max(F.struct("users", (-F.col("ms")).alias("early"))).alias("top"))
    peaks = hours.groupBy("class_id", F.floor(F.col("hour") * HOUR_MS / DAY_MS).alias("day")).agg(F.max("top").alias("top"))
    shown = days.select(F.col("class_id").alias("_class"), F.col("day").alias("_day"))
    return (peaks.join(shown, F.col("class_id").eqNullSafe(F.col("_class")) & (F.col("day") == F.col("_day")), "left_semi")
            .select("class_id", epoch_ms_to_wall_clock(F.col("day") * DAY_MS, "UTC").cast("date").alias("day"),
                    F.col("top.users").alias("peak_users"), (-F.col("top.early")).alias("peak_ms")))
