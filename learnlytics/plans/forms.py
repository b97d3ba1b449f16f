"""Batches of form input applied to stored tables.

The web forms edit one solution or record one self-check at a time; here a
whole batch of edits or answers is applied in one job.  Within a batch the
latest entry per key wins (ties to the greatest entry id), a partial
aggregate, and the winners are merged into the stored table with one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from .. import schemas
from ..functions.columns import latest_of, name_key
from ..operators.clean import WORK_KEY
from ..operators.merge import update_rows
from ..sources.tables import write_new_table

# Self-check answers the form accepts, exactly as stored.
SELF_CHECK_VALUES = ["same", "different", "better", "close", "none"]


def resolve_user_names(names: DataFrame, users: DataFrame, column: str = "user_name") -> DataFrame:
    """Each distinct typed name with the smallest user id whose name matches it.

    Names match ignoring case and trailing spaces (leading spaces count);
    the id is NULL when no user matches.
    """
    typed = names.select(F.col(column).alias("user_name")).filter(F.col("user_name").isNotNull()).distinct()
    known = (users.filter(F.col("user_name").isNotNull())
             .groupBy(name_key("user_name").alias("_key")).agg(F.min("user_id").alias("user_id")))
    return (typed.join(known, name_key(typed["user_name"]) == known["_key"], "left")
            .select(typed["user_name"], known["user_id"]))


def winning_answers(answers: DataFrame, users: DataFrame) -> DataFrame:
    """Valid answers resolved to users; the latest per work key wins."""
    valid = answers.filter(F.col("self_check").isin(*SELF_CHECK_VALUES))
    resolved = resolve_user_names(valid, users).filter(F.col("user_id").isNotNull())
    keyed = valid.join(resolved, "user_name")
    winner = latest_of(F.struct("self_check", "answered_at"), F.col("answered_at"), F.col("answer_id"))
    return (keyed.groupBy(*WORK_KEY).agg(winner.alias("w"))
            .select(*WORK_KEY, F.col("w.self_check").alias("self_check"),
                    F.col("w.answered_at").alias("self_check_time")))


def self_checks_merge(works: DataFrame, users: DataFrame, answers: DataFrame) -> DataFrame:
    """New student works with the winning answers applied to existing works (plus ``action``)."""
    return update_rows(works.select(*schemas.STUDENT_WORKS.fieldNames()), winning_answers(answers, users),
                       WORK_KEY, ["self_check", "self_check_time"])


def record_self_checks(works: DataFrame, users: DataFrame, answers: DataFrame,
                       location: str) -> tuple[DataFrame, dict[str, int]]:
    """Write the new student works; report applied and ignored answer counts.

    ``applied`` counts works that took an answer; ``ignored`` counts the
    other answers of the batch (invalid, unknown user, superseded or for a
    work that does not exist).
    """
    observation = Observation("self_checks")
    merged = self_checks_merge(works, users, answers).observe(
        observation, F.count_if(F.col("action") == F.lit("updated")).alias("applied"))
    table = write_new_table(merged.drop("action"), location, schemas.STUDENT_WORKS)
    applied = int(observation.get.get("applied", 0))
    return table, {"applied": applied, "ignored": answers.count() - applied}


def winning_edits(edits: DataFrame) -> DataFrame:
    """The latest edit per activity, ties to the greatest edit id."""
    return edits.groupBy("activity_id").agg(
        latest_of(F.col("post_text"), F.col("edited_at"), F.col("edit_id")).alias("new_text"))


def solutions_merge(solutions: DataFrame, edits: DataFrame) -> DataFrame:
    """New solutions: every solution of an edited activity takes the winning text;
    an edited activity without a solution gains one, id ``activity_id * 10 + 1``."""
    winners = winning_edits(edits).withColumn("_edited", F.lit(True))
    stored = solutions.select(*schemas.SOLUTIONS.fieldNames()).withColumn("_stored", F.lit(True))
    joined = stored.join(winners, "activity_id", "full_outer")
    solution_id = F.when(F.col("_stored").isNull(), F.col("activity_id") * F.lit(10) + F.lit(1)).otherwise(
        F.col("solution_id"))
    text = F.when(F.col("_edited").isNotNull(), F.col("new_text")).otherwise(F.col("post_text"))
    return joined.select(solution_id.alias("solution_id"), "activity_id", text.alias("post_text"))


def upsert_solutions(solutions: DataFrame, edits: DataFrame, location: str) -> DataFrame:
    """Write the new solutions table and read it back."""
    return write_new_table(solutions_merge(solutions, edits), location, schemas.SOLUTIONS)
