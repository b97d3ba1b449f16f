"""Smoothed distribution of completed-work counts per class.

A Gaussian kernel density with Scott's bandwidth ``h = s * n^(-1/5)`` (``s``
the sample deviation, ``n`` the students with works), sampled on ``grid``
points from ``min - cut*h`` to ``max + cut*h``.  Students are first reduced
to (class, count value, students) rows, so the work per class is ``grid``
times the number of distinct counts, never times the number of students.
Each such row is expanded into the ``grid`` sample points (a fixed factor)
and summed per (class, grid point): two partial aggregations.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRID_POINTS = 200
CUT = 3


def class_moments(completions: DataFrame) -> DataFrame:
    """Per class: students, sample deviation, bandwidth and count range; n >= 2 and s > 0 only."""
    moments = completions.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(F.col("completed").cast("double")).alias("s"),
        F.min("completed").alias("lo"),
        F.max("completed").alias("hi"))
    moments = moments.filter((F.col("n") >= 2) & (F.col("s") > 0))
    return moments.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))


def completion_density(completions: DataFrame, grid: int = GRID_POINTS, cut: float = CUT) -> DataFrame:
    """``(class_id, grid_i, x, density)``: the kernel density on ``grid`` points per class."""
    moments = class_moments(completions)
    values = completions.groupBy("class_id", F.col("completed").alias("c")).agg(F.count(F.lit(1)).alias("w"))
    start = F.col("lo") - F.lit(float(cut)) * F.col("h")
    step = (F.col("hi") - F.col("lo") + F.lit(2.0 * cut) * F.col("h")) / F.lit(float(grid - 1))
    points = (values.join(moments, "class_id")
              .select("class_id", "c", "w", "n", "h", start.alias("x0"), step.alias("dx"),
                      F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("grid_i"))
              .withColumn("x", F.col("x0") + F.col("grid_i") * F.col("dx")))
    z = (F.col("x") - F.col("c")) / F.col("h")
    kernel = F.col("w") * F.exp(-(z * z) / F.lit(2.0))
    norm = F.col("n") * F.col("h") * F.lit(math.sqrt(2.0 * math.pi))
    summed = points.groupBy("class_id", "grid_i").agg(
        F.sum(kernel).alias("k"), F.max("x").alias("x"), F.max(norm).alias("norm"))
    return summed.select("class_id", F.col("grid_i").cast("int").alias("grid_i"), "x",
                         (F.col("k") / F.col("norm")).alias("density"))


# Densities equal to this many decimals count as a tie, so that points that
# are equal in exact arithmetic do not split on summation-order noise.
TIE_DECIMALS = 12


def density_peaks(density: DataFrame) -> DataFrame:
    """Per class: the grid point of greatest density, ties to the smallest ``grid_i``."""
    level = F.round(F.col("density"), TIE_DECIMALS)
    best = density.groupBy("class_id").agg(
        F.max(F.struct(level.alias("level"), (-F.col("grid_i")).alias("neg_i"), F.col("x"),
                       F.col("density"))).alias("p"))
    return best.select("class_id", F.col("p.x").alias("peak_x"), F.col("p.density").alias("peak_density"))


def density_peak(density: DataFrame, completions: DataFrame) -> DataFrame:
    """Every student of a class with a density, with the class peak; the marker stands at ``completed``."""
    return (completions.join(density_peaks(density), "class_id")
            .select("class_id", "user_id", "completed", "peak_x", "peak_density"))
