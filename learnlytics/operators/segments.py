"""Groups of learners who study alike, by k-means over their behaviour features."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import LEARNER
from ..session import new_work_dir
from ..sources.tables import write_new_table
from .features import FEATURE_COLUMNS

#: Centres that move less than this in a step have settled.
SETTLED = 1e-3


def _scaled(features: DataFrame) -> DataFrame:
    """Distinct sets of features with ``learners``, their number, and ``point``: standardised logarithms."""
    logs = {c: F.log1p(F.col(c).cast("double")) for c in FEATURE_COLUMNS}
    stats = features.agg(*[F.avg(x).alias(f"{c}_mean") for c, x in logs.items()],
                         *[F.stddev_pop(x).alias(f"{c}_dev") for c, x in logs.items()],
                         *[(F.min(c) == F.max(c)).alias(f"{c}_flat") for c in FEATURE_COLUMNS]).first()
    # Equal values may leave a deviation of rounding errors; they tell nobody apart.
    scaled = [F.lit(0.0) if stats[f"{c}_flat"] is not False else (x - stats[f"{c}_mean"]) / stats[f"{c}_dev"] for c, x in logs.items()]
    return features.groupBy(*FEATURE_COLUMNS).agg(F.count(F.lit(1)).alias("learners")).withColumn("point", F.array(*scaled))


def _distance(centre: list[float]) -> Column:
    return F.sqrt(sum(((F.get("point", F.lit(i)) - x) ** 2 for i, x in enumerate(centre)), F.lit(0.0)))


def _nearest(centres: list[list[float]]) -> Column:
    """(distance, group) of the nearest centre; of equally near ones the first."""
    return F.array_min(F.array(*[F.struct(_distance(c).alias("distance"), F.lit(i).alias("group")) for i, c in enumerate(centres)]))


def _settled_groups(points: DataFrame, groups: int) -> tuple[list[list[float]], list[float]]:
    """Centres of ``groups`` non-empty groups in which every point is nearest to its own, and each group's mean online time.

    Spark's k-means finds the first centres.  It can return fewer than asked
    for, and a group can run empty later; the point farthest from all centres
    then opens a new one.  A step is one aggregate of a row per group.
    """
    model = KMeans(k=groups, seed=1, weightCol="learners", maxIter=50).fit(
        points.select("learners", array_to_vector("point").alias("features"))) if groups > 1 else None
    centres = [[float(x) for x in c] for c in model.clusterCenters()] if model else [[0.0] * len(FEATURE_COLUMNS)]
    mean = lambda value: F.sum(value * F.col("learners")) / F.sum("learners")
    while True:
        while len(centres) < groups:
            centres.append(points.orderBy(_nearest(centres)["distance"].desc(), "point").first()["point"])
        rows = (points.withColumn("group", _nearest(centres)["group"]).groupBy("group")
                .agg(F.array(*[mean(F.get("point", F.lit(i))) for i in range(len(FEATURE_COLUMNS))]).alias("centre"),
                     mean(F.col("online_seconds")).alias("online")).orderBy("group").collect())
        moved = max(math.dist(centres[r["group"]], r["centre"]) for r in rows)
        settled = len(rows) == groups and moved < SETTLED
        if settled:
            return centres, [r["online"] for r in rows]
        centres = [r["centre"] for r in rows]


def learner_segments(features: DataFrame, groups: int = 4) -> DataFrame:
    """(learner, segment, distance) for every row of ``features``: segments are numbered by ascending mean online time.

    With fewer distinct sets of features than ``groups`` each set is a
    segment of its own.  Learners with equal features share a segment.
    ``distance`` is measured to the mean of the segment's learners.
    """
    if groups < 1:
        raise ValueError("groups must be at least 1")
    spark = features.sparkSession
    features = write_new_table(features.select(*LEARNER, *FEATURE_COLUMNS), new_work_dir(spark, "features"))
    points = write_new_table(_scaled(features), new_work_dir(spark, "points"))
    groups = min(groups, points.limit(groups).count())
    if not groups:
        return features.select(*LEARNER, F.lit(0).alias("segment"), F.lit(0.0).alias("distance"))
    centres, online = _settled_groups(points, groups)
    order = sorted(range(groups), key=lambda i: (online[i], i))
    grouped = points.withColumn("segment", F.get(F.lit([order.index(i) for i in range(groups)]), _nearest(centres)["group"]))
    means = grouped.groupBy("segment").agg(F.array(*[
        F.sum(F.get("point", F.lit(i)) * F.col("learners")) / F.sum("learners") for i in range(len(FEATURE_COLUMNS))]).alias("centre"))
    own = F.sqrt(F.aggregate(F.zip_with("point", "centre", lambda a, b: (a - b) ** 2), F.lit(0.0), lambda a, b: a + b))
    # There are at most ``groups`` centres.
    placed = grouped.join(F.broadcast(means), "segment").select(*FEATURE_COLUMNS, "segment", own.alias("distance"))
    return features.join(placed, FEATURE_COLUMNS).select(*LEARNER, "segment", "distance")
