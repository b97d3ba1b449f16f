"""How many works each student will still hand in, forecast from behaviour so far.

Every student's forecast comes from a linear regression that other students
taught.  Users are dealt into folds, and the model for a fold sees neither the
later works of its users nor any figure that these had a part in: the mean
of a class, itself a feature, leaves out the fold that is forecast and the
fold of the row it stands in.  So the squared errors of a past date tell
how good the forecasts of today are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import epoch_ms_to_wall_clock
from ..session import new_work_dir
from ..sources.tables import write_new_table
from .features import ASSIGNMENT

STUDENT = ["class_id", "user_id"]
FOLDS = 5
DAY_MS = 86_400_000
#: Students of the whole platform who count with a class, so that the mean of a small class is not left to chance.
BORROWED = 5
#: Fewer students teach nothing beyond the mean of the class.
LEAST_STUDENTS = 50
BEHAVIOUR = ["visits", "activities", "assignments", "untouched", "seconds", "recent_visits", "days_since_first", "days_since_last",
             "works_so_far"]


def behaviour_until(log: DataFrame, works: DataFrame, as_of_ms: int) -> DataFrame:
    """Per student of a class seen before ``as_of_ms``: behaviour until then, and ``later_works`` from then on.

    ``untouched`` are assignments that the student has opened and not handed in.  Works without a submit time don't count.
    """
    as_of = epoch_ms_to_wall_clock(F.lit(as_of_ms).cast("long"), "UTC")
    recent = F.col("enter_ms") >= as_of_ms - 30 * DAY_MS
    opened = (log.filter(F.col("enter_ms") < as_of_ms).groupBy(*STUDENT, "activity_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(recent).alias("recent_visits"),
        F.coalesce(F.sum("duration_s"), F.lit(0)).alias("seconds"), F.min("enter_ms").alias("first_ms"), F.max("enter_ms").alias("last_ms"),
        F.max((F.col("activity_type") == ASSIGNMENT).cast("int")).alias("assignment")))
    handed_in = works.groupBy(*STUDENT, "activity_id").agg(
        F.count_if(F.col("submit_time") < as_of).alias("before"), F.count_if(F.col("submit_time") >= as_of).alias("later"))
    # Works of activities that the log doesn't show count as well.
    both = opened.join(handed_in, [*STUDENT, "activity_id"], "full_outer")
    days = lambda ms: F.greatest((F.lit(as_of_ms) - ms) / DAY_MS, F.lit(0.0))
    return both.groupBy(*STUDENT).agg(
        F.sum("visits").alias("visits"), F.count("visits").alias("activities"), F.sum("assignment").alias("assignments"),
        F.count_if((F.col("assignment") == 1) & (F.coalesce("before", F.lit(0)) == 0)).alias("untouched"),
        F.sum("seconds").alias("seconds"), F.sum("recent_visits").alias("recent_visits"),
        days(F.min("first_ms")).alias("days_since_first"), days(F.max("last_ms")).alias("days_since_last"),
        F.coalesce(F.sum("before"), F.lit(0)).alias("works_so_far"), F.coalesce(F.sum("later"), F.lit(0)).alias("later_works"),
    ).filter("visits is not null")


def _mean_without(*folds: Column | int) -> Column:
    """The class's mean of later works, lent some of everyone's, without the students of ``folds``."""
    inside = lambda i: reduce(Column.__and__, [F.lit(i) != f for f in folds])
    total = lambda name: sum((F.when(inside(i), F.get(name, F.lit(i))).otherwise(0) for i in range(FOLDS)), F.lit(0.0))
    everyone = F.coalesce(F.try_divide(total("all_later"), total("all_students")), F.lit(0.0))
    return (total("class_later") + BORROWED * everyone) / (total("class_students") + BORROWED)


def completion_forecast(log: DataFrame, works: DataFrame, as_of_ms: int) -> DataFrame:
    """(class_id, user_id, predicted_works, later_works) of every student seen before ``as_of_ms``.

    Forecasts are finite and never negative.  With too few other students to learn from they are the mean of the class.
    """
    spark = log.sparkSession
    fold = F.pmod(F.xxhash64("user_id"), F.lit(FOLDS)).cast("int")
    students = write_new_table(behaviour_until(log, works, as_of_ms).withColumn("fold", fold), new_work_dir(spark, "behaviour"))
    by_fold = lambda value: [F.sum(F.when(F.col("fold") == i, value).otherwise(0)) for i in range(FOLDS)]
    sums = lambda kind: [F.array(*by_fold(F.col("later_works"))).alias(f"{kind}_later"), F.array(*by_fold(1)).alias(f"{kind}_students")]
    everyone = students.agg(*sums("all")).first()
    known = students.join(students.groupBy("class_id").agg(*sums("class")), "class_id").select(
        "*", *[F.array(*[F.lit(x or 0) for x in everyone[name]]).alias(name) for name in ("all_later", "all_students")])
    # Counts are heavy-tailed; a student's activity also matters in proportion to what the class does.
    numbers = [F.log1p(c).alias(f"log_{c}") for c in BEHAVIOUR]
    inputs = ["class_mean", *[f"log_{c}" for c in BEHAVIOUR], *[f"class_{c}" for c in BEHAVIOUR]]
    assembler = VectorAssembler(inputCols=inputs, outputCol="inputs")

    def prepared(rows: DataFrame, class_mean: Column) -> DataFrame:
        shaped = rows.select(*STUDENT, F.col("later_works").cast("double"), class_mean.alias("class_mean"), *numbers)
        return assembler.transform(shaped.select("*", *[(F.col("class_mean") * F.col(f"log_{c}")).alias(f"class_{c}") for c in BEHAVIOUR]))

    forecasts = []
    for i in range(FOLDS):
        rows = prepared(known.filter(F.col("fold") == i), _mean_without(i))
        predicted = F.col("class_mean")
        if sum(n or 0 for n in everyone["all_students"]) - (everyone["all_students"][i] or 0) >= LEAST_STUDENTS:
            others = prepared(known.filter(F.col("fold") != i), _mean_without(i, F.col("fold")))
            model = LinearRegression(featuresCol="inputs", labelCol="later_works", regParam=0.1).fit(others)
            rows, predicted = model.transform(rows), F.col("prediction")
        forecasts.append(rows.select(*STUDENT, F.greatest(predicted, F.lit(0.0)).alias("predicted_works"),
                                     F.col("later_works").cast("long").alias("later_works")))
    return reduce(DataFrame.unionByName, forecasts)
