"""How long activities take, from weekly summaries that answer any span of weeks without the log.

A summary is a KLL sketch of an activity's visit durations in one week.  Sketches merge, so
the quartiles of a span come from those of its weeks; a new week adds one small row for each activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import epoch_ms_to_wall_clock, iso_week, iso_year

ACTIVITY = ["course_id", "activity_id"]
#: With this size a quantile's rank is off by about 0.3 % of all visits in one case of a hundred, and by 1 % in none that matters.
SKETCH_SIZE = 1000


def weekly_durations(visits: DataFrame) -> DataFrame:
    """(course_id, activity_id, week, visits, sketch) of every activity and week, numbered from the week of 1970-01-01 on."""
    day = F.datediff(epoch_ms_to_wall_clock(F.col("enter_ms"), "UTC").cast("date"), F.lit("1970-01-01").cast("date"))
    # That day was a Thursday, and weeks begin on Mondays.
    return visits.groupBy(*ACTIVITY, F.floor((day + 3) / 7).alias("week")).agg(
        F.count(F.lit(1)).alias("visits"), F.kll_sketch_agg_bigint("duration_s", SKETCH_SIZE).alias("sketch"))


def activity_time_trend(summaries: DataFrame, weeks: int = 4) -> DataFrame:
    """Visits and duration quartiles of every activity in each week it was visited and the ``weeks - 1`` before it."""
    shown = summaries.select(*ACTIVITY, "week")
    spans = (summaries.withColumn("week", F.explode(F.sequence("week", F.col("week") + weeks - 1))).join(shown, [*ACTIVITY, "week"], "left_semi")
             .groupBy(*ACTIVITY, "week").agg(F.sum("visits").alias("visits"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")))
    monday = F.date_add(F.lit("1970-01-01").cast("date"), (F.col("week") * 7 - 3).cast("int"))
    quartile = lambda share: F.kll_sketch_get_quantile_bigint("sketch", F.lit(share))
    return spans.select(*ACTIVITY, iso_year(monday).alias("iso_year"), iso_week(monday).alias("iso_week"), "visits",
                        quartile(0.25).alias("q1_s"), quartile(0.5).alias("median_s"), quartile(0.75).alias("q3_s"))
