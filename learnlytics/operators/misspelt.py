"""Roster names without a learning record that are probably misspelt.

Two names are at most one edit apart only if they share a spelling once each
may lose a character.  So both sides are indexed by all their spellings with
one character less, names that share one within a class meet, and the edit distance decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shorter names match only if they are the same but for capitals and outer spaces.
LEAST_CHARS = 3


def spellings(name: Column) -> Column:
    """Hashes of a name and, if it is long enough, of it without each of its characters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, 1, i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.transform(F.when(F.length(name) >= LEAST_CHARS, F.array_append(shorter, name)).otherwise(F.array(name)),
                                        lambda spelling: F.xxhash64(spelling)))


def roster_near_matches(reconciled: DataFrame, active: DataFrame) -> DataFrame:
    """(class_id, name, user_id, real_name, edits): whom of a class a roster name without a record may mean.

    ``reconciled`` is the roster with ``has_record`` and ``active`` the students with works.  Students whose
    name stands in the class's roster are not meant.  Names compare in lower case without outer spaces.
    """
    compared = lambda name: F.lower(F.trim(F.col(name)))
    names = reconciled.filter(~F.col("has_record") & F.col("name").isNotNull()).select("class_id", "name", compared("name").alias("typed"))
    listed = reconciled.select("class_id", F.col("name").alias("real_name"))
    students = (active.filter("real_name is not null").join(listed, ["class_id", "real_name"], "left_anti")
                .select("class_id", "user_id", "real_name", compared("real_name").alias("known")))
    pairs = (names.filter("typed <> ''").withColumn("spelling", F.explode(spellings(F.col("typed"))))
             .join(students.filter("known <> ''").withColumn("spelling", F.explode(spellings(F.col("known")))), ["class_id", "spelling"])
             .drop("spelling").distinct().withColumn("edits", F.levenshtein("typed", "known")))
    enough = F.least(F.length("typed"), F.length("known")) >= LEAST_CHARS
    return pairs.filter((F.col("edits") == 0) | ((F.col("edits") == 1) & enough)).select("class_id", "name", "user_id", "real_name", "edits")
