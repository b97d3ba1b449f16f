"""How points and badges grow over time.

All features are sums over visits, so their values at every moment are
running sums.  Visits are added up per learner, activity and moment (or week)
before any window sorts them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import epoch_ms_to_wall_clock, iso_week, iso_year
from ..schemas import LEARNER
from ..session import new_work_dir
from ..sources.tables import write_new_table
from .badges import LEVEL_TIERS, UNIT_TIERS, UNIT_TRACK
from .clean import clean_visits
from .features import ACTIVITY_TOTALS, activity_totals, with_video_lengths
from .scoring import LEVEL_GAPS, TRACKS, level_of, track_parts


def running_features(totals: DataFrame, time: str) -> DataFrame:
    """Each learner's features up to and including every ``time`` with a visit, from totals by activity and time."""
    so_far = Window.partitionBy(*LEARNER, "activity_id").orderBy(time)
    views = F.sum("video_views").over(so_far)
    second = ((views >= 2) & (views - F.col("video_views") < 2)).cast("long")
    gained = (totals.withColumn("rewatched_videos", second).groupBy(*LEARNER, time)
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in [*ACTIVITY_TOTALS, "rewatched_videos"]]))
    until = Window.partitionBy(*LEARNER).orderBy(time)
    return gained.select(*LEARNER, time, *[F.sum(c).over(until).alias(c) for c in [*ACTIVITY_TOTALS, "rewatched_videos"]])


def badge_first_earned(log: DataFrame, video_lengths: DataFrame, syllabus: DataFrame) -> DataFrame:
    """``earned_ms`` of every badge: when the visits entered so far first sufficed for it.

    No badge is earned before the learner's first video visit.
    """
    visits = with_video_lengths(clean_visits(log), video_lengths, ("enter_ms",))
    totals = write_new_table(activity_totals(visits, by=("enter_ms",)), new_work_dir(log.sparkSession, "moments"))

    scored = running_features(totals, "enter_ms").filter(F.col("video_views") > 0)
    points = track_parts()
    tops = F.array(*[F.struct(F.lit(t).alias("track"), F.greatest(F.lit(0), F.least(
        level_of(points[t][0], gap) - 1, F.lit(LEVEL_TIERS))).cast("int").alias("top")) for t, gap in zip(TRACKS, LEVEL_GAPS)])
    reached = (scored.select(*LEARNER, "enter_ms", F.inline(tops)).filter("top > 0")
               .groupBy(*LEARNER, "track", "top").agg(F.min("enter_ms").alias("earned_ms")))
    before = F.lag("top", 1, 0).over(Window.partitionBy(*LEARNER, "track").orderBy("top"))
    levels = (reached.withColumn("_before", before)
              .select(*LEARNER, "track", F.explode(F.sequence(F.col("_before") + 1, F.col("top"))).alias("tier"), "earned_ms"))

    units = syllabus.select("course_id", "unit", "activity_id").distinct()
    sizes = units.groupBy("course_id", "unit").agg(F.count(F.lit(1)).alias("unit_size"))
    first_visits = totals.groupBy(*LEARNER, "activity_id").agg(F.min("enter_ms").alias("first_ms"))
    first_videos = totals.filter("video_views > 0").groupBy(*LEARNER).agg(F.min("enter_ms").alias("video_ms"))
    passed = (first_visits.join(units.filter((F.col("unit") >= 0) & (F.col("unit") < UNIT_TIERS)), ["course_id", "activity_id"])
              .groupBy(*LEARNER, "unit").agg(F.count(F.lit(1)).alias("hits"), F.max("first_ms").alias("first_ms"))
              .join(sizes, ["course_id", "unit"]).filter("hits = unit_size").join(first_videos, LEARNER))
    return levels.unionByName(passed.select(*LEARNER, F.lit(UNIT_TRACK).alias("track"), (F.col("unit") + 1).cast("int").alias("tier"),
                                            F.greatest("first_ms", "video_ms").alias("earned_ms")))


def class_engagement_trend(log: DataFrame, video_lengths: DataFrame) -> DataFrame:
    """Per class and ISO week with a visit: learners scored so far and the means of their points.

    A learner adds to the class's sums what a week changed, so learners
    without a visit in a week keep their points in it.
    """
    entered = epoch_ms_to_wall_clock(F.col("enter_ms"))
    visits = clean_visits(log).withColumn("week", iso_year(entered) * 100 + iso_week(entered))
    totals = activity_totals(with_video_lengths(visits, video_lengths, ("week",)), by=("week",))
    points = {f"{t}_points": total for t, (total, _) in track_parts().items()} | {"learners": F.lit(1)}
    reached = running_features(totals, "week").select(
        *LEARNER, "week", *[F.when(F.col("video_views") > 0, value).otherwise(0).cast("long").alias(c) for c, value in points.items()])
    by_week = Window.partitionBy(*LEARNER).orderBy("week")
    gained = reached.select("course_id", "class_id", "week", *[(F.col(c) - F.lag(c, 1, 0).over(by_week)).alias(c) for c in points])
    until = Window.partitionBy("course_id", "class_id").orderBy("week")
    sums = (gained.groupBy("course_id", "class_id", "week").agg(*[F.sum(c).alias(c) for c in points])
            .select("course_id", "class_id", "week", *[F.sum(c).over(until).alias(c) for c in points]).filter("learners > 0"))
    return sums.select("course_id", "class_id", F.floor(F.col("week") / 100).cast("int").alias("iso_year"),
                       (F.col("week") % 100).cast("int").alias("iso_week"), "learners",
                       *[(F.col(f"{t}_points") / F.col("learners")).alias(f"{t}_mean") for t in TRACKS])
