"""Classmates who repeatedly hand in the same assignments at nearly the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import EPOCH_NTZ
from ..session import new_work_dir
from ..sources.tables import write_new_table
from .components import components

MINUTE_US = 60_000_000


def submission_links(works: DataFrame, minutes: int = 60, min_activities: int = 2) -> DataFrame:
    """(class_id, user_a, user_b), a < b, who submitted ``min_activities`` activities or more within ``minutes`` of each other.

    Time is cut into slots of ``minutes``, so a submission meets only those
    of its own slot and the next one, never all of the activity.  Works
    without a submit time count for nothing.
    """
    width = minutes * MINUTE_US
    at = F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), F.col("submit_time"))
    sent = (works.filter("submit_time is not null").select("class_id", "activity_id", "user_id", at.alias("at")).distinct()
            .withColumn("slot", F.floor(F.col("at") / max(width, 1))))
    earlier = sent.select("class_id", "activity_id", F.col("user_id").alias("first"), F.col("at").alias("first_at"),
                          F.explode(F.array("slot", F.col("slot") + 1)).alias("slot"))
    apart = F.col("at") - F.col("first_at")
    near = earlier.join(sent, ["class_id", "activity_id", "slot"]).filter(
        (F.col("first") != F.col("user_id")) & apart.between(0, width))
    return (near.groupBy("class_id", F.least("first", "user_id").alias("user_a"), F.greatest("first", "user_id").alias("user_b"))
            .agg(F.count_distinct("activity_id").alias("shared")).filter(F.col("shared") >= min_activities)
            .select("class_id", "user_a", "user_b"))


def submission_rings(works: DataFrame, minutes: int = 60, min_activities: int = 2) -> DataFrame:
    """Every linked student with the ring (all whom links reach within the class), its size and the student's direct partners."""
    links = write_new_table(submission_links(works, minutes, min_activities), new_work_dir(works.sparkSession, "links"))
    student = lambda user: F.struct("class_id", F.col(user).alias("user_id"))
    pairs = links.select(student("user_a").alias("a"), student("user_b").alias("b"))
    rings = components(pairs)
    sizes = rings.groupBy("root").agg(F.count("node").alias("ring_size"))
    partners = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("node").alias("partners"))
    return rings.join(sizes, "root").join(partners, "node").select(
        "node.class_id", "node.user_id", F.col("root.user_id").alias("ring_id"), "ring_size", "partners")
