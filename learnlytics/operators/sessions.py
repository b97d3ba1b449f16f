"""Visits of a learner in time order: study sessions and the paths between activities.

Windows run per learner, and the counts after them group by keys that begin
with the learner, so the log is shuffled once for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import LEARNER
from .parts import in_small_parts


def learning_sessions(visits: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Sittings of each learner: a visit entered over ``gap_minutes`` after all earlier ones ended starts a new one.

    Visits entered in the same millisecond share a session.  ``active_ms``
    counts overlapping visits once and leaves pauses out.
    """
    by_time = Window.partitionBy(*LEARNER).orderBy("enter_ms")
    end = F.col("enter_ms") + 1000 * F.col("duration_s")
    ended = visits.select(*LEARNER, "activity_id", "enter_ms", "duration_s", end.alias("end_ms"))
    timed = in_small_parts(ended, *LEARNER).select(
        "*", F.max("end_ms").over(by_time.rangeBetween(Window.unboundedPreceding, -1)).alias("_idle_from"),
        F.max("end_ms").over(by_time.rowsBetween(Window.unboundedPreceding, -1)).alias("_covered_to"))
    starts = F.col("_idle_from").isNull() | (F.col("enter_ms") > F.col("_idle_from") + int(gap_minutes * 60_000))
    uncovered = F.col("end_ms") - F.greatest("enter_ms", "_covered_to")
    return (timed.withColumn("start_ms", F.max(F.when(starts, F.col("enter_ms"))).over(by_time))
            .groupBy(*LEARNER, "start_ms").agg(
                F.max("end_ms").alias("end_ms"), F.count(F.lit(1)).alias("visits"),
                F.count_distinct("activity_id").alias("activities"), F.sum("duration_s").alias("online_seconds"),
                F.sum(F.greatest(uncovered, F.lit(0))).alias("active_ms")))


def activity_transitions(visits: DataFrame) -> DataFrame:
    """Steps from each activity of a course to the next one that the same learner opened; NULL where learners stopped.

    Successive visits to one activity are one stay, so reloads make no step.
    """
    in_order = Window.partitionBy(*LEARNER).orderBy("enter_ms", "activity_id")
    stays = (in_small_parts(visits.select(*LEARNER, "activity_id", "enter_ms"), *LEARNER)
             .withColumn("_last", F.lag("activity_id").over(in_order))
             .filter(F.col("_last").isNull() | (F.col("_last") != F.col("activity_id"))))
    steps = stays.withColumn("next_activity_id", F.lead("activity_id").over(in_order))
    step = ["course_id", "activity_id", "next_activity_id"]
    per_learner = steps.groupBy(*LEARNER, "activity_id", "next_activity_id").agg(F.count(F.lit(1)).alias("times"))
    counted = per_learner.groupBy(*step).agg(F.sum("times").alias("transitions"), F.count(F.lit(1)).alias("learners"))
    total = F.sum("transitions").over(Window.partitionBy("course_id", "activity_id"))
    return counted.select(*step, "transitions", "learners", (F.col("transitions") / total).alias("share"))
