"""Course and class reports over stored tables.

Every report answers for all classes and students at once; the web pages
that show one student filter the result.  Rankings run over each whole class
(and activity) before any student is picked, over range partitions so that no
class is one task's work (:mod:`.ranking`); aggregates are taken before joins
so that no join fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import zero_if_null
from ..functions.time import iso_week, iso_year
from .names import activity_names_by_id
from .ranking import rank_within

ASSIGNMENT = "assignment"
ADMIN_ROLE = "Admin"


SUBMISSION_GROUP = ["class_id", "activity_id"]


def submission_order() -> list:
    """Order of submission within a class and activity: time (NULL first), then user."""
    return [F.col("submit_time").asc_nulls_first(), F.col("user_id").asc()]


def submission_rank(works: DataFrame) -> DataFrame:
    """1-based submission position of every work within its class and activity.

    Ranked over the whole class before any student is picked.
    """
    rows = works.select("class_id", "activity_id", "user_id", "submit_time")
    return rank_within(rows, SUBMISSION_GROUP, submission_order(), "submit_rank")


def activity_completions(works: DataFrame) -> DataFrame:
    """Works per class and activity: the students who completed it."""
    return works.groupBy("class_id", "activity_id").agg(F.count(F.lit(1)).alias("completed"))


def student_completions(works: DataFrame) -> DataFrame:
    """Works per class and student; students without works are absent."""
    return works.groupBy("class_id", "user_id").agg(F.count(F.lit(1)).alias("completed"))


def solution_counts(solutions: DataFrame, activities: DataFrame | None = None, by: str = "activity") -> DataFrame:
    """Reference solutions per activity, or per course (``by='course'``, through ``activities``).

    Empty and NULL texts count.  Per course, the solutions are counted per
    activity first, so the join with the activities never fans out.
    """
    per_activity = solutions.groupBy("activity_id").agg(F.count(F.lit(1)).alias("solution_count"))
    if by == "activity":
        return per_activity
    if by != "course" or activities is None:
        raise ValueError("by='course' needs the activities table")
    return (activities.select("course_id", "activity_id").join(per_activity, "activity_id")
            .groupBy("course_id").agg(F.sum("solution_count").cast("long").alias("solution_count")))


def activity_counts(activities: DataFrame) -> DataFrame:
    """Activities and assignments per course."""
    return activities.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("activities"),
        F.count_if(F.col("activity_type") == F.lit(ASSIGNMENT)).alias("assignments"))


def self_check_distribution(works: DataFrame) -> DataFrame:
    """Answers per activity and self-check value across classes; NULL and blank answers left out."""
    answered = works.filter(F.col("self_check").isNotNull() & (F.rtrim(F.col("self_check")) != F.lit("")))
    return answered.groupBy("activity_id", "self_check").agg(F.count(F.lit(1)).alias("answers"))


def weekly_attendance(works: DataFrame) -> DataFrame:
    """Submissions per class, student and ISO week (with its ISO year)."""
    timed = works.filter(F.col("submit_time").isNotNull())
    return (timed.groupBy("class_id", "user_id", iso_year(F.col("submit_time")).alias("iso_year"),
                          iso_week(F.col("submit_time")).alias("iso_week"))
            .agg(F.count(F.lit(1)).alias("submissions")))


def standing_order() -> list:
    """Class ranking by completed works, most first, ties by user id."""
    return [F.col("completed").desc(), F.col("user_id").asc()]


def _ranked_class(completions: DataFrame, rank: str, size: str | None = None) -> DataFrame:
    rows = completions.select("class_id", "user_id", "completed")
    return rank_within(rows, ["class_id"], standing_order(), rank, size)


def completion_leaderboard(completions: DataFrame, k: int | None = None) -> DataFrame:
    """Students of each class by completed works with their 1-based position; top ``k`` if given."""
    ranked = _ranked_class(completions, "position")
    return ranked if k is None else ranked.filter(F.col("position") <= F.lit(k))


def class_positions(completions: DataFrame) -> DataFrame:
    """0-based position, class size and 'top N%' of every student with works.

    ``top_percent = round(position / (n + 1) * 100)`` half to even, with ``n``
    the students of the class who have works.
    """
    ranked = (_ranked_class(completions, "rank", "students")
              .withColumn("position", (F.col("rank") - 1).cast("long"))
              .select("class_id", "user_id", "completed", "position", "students"))
    top = F.bround(F.col("position").cast("double") / (F.col("students") + 1).cast("double") * F.lit(100.0), 0)
    return ranked.withColumn("top_percent", top.cast("long"))


def completion_standing(completions: DataFrame, enrollment: DataFrame) -> DataFrame:
    """Every enrolled student's standing; position and top_percent NULL without works.

    ``students`` is the class's number of students with works (0 if none).
    """
    positions = class_positions(completions)
    sizes = positions.groupBy("class_id").agg(F.max("students").alias("class_students"))
    enrolled = enrollment.select("class_id", "user_id")
    joined = (enrolled.join(positions.select("class_id", "user_id", "position", "top_percent"),
                            ["class_id", "user_id"], "left")
              .join(sizes, "class_id", "left"))
    return joined.select("class_id", "user_id", "position",
                         F.coalesce(F.col("class_students"), F.lit(0)).cast("long").alias("students"),
                         "top_percent")


def student_courses(users: DataFrame, enrollment: DataFrame, classes: DataFrame, courses: DataFrame,
                    activities: DataFrame) -> DataFrame:
    """Each user's enrolled classes: course id, 'course- class' title, course activity count.

    The title is NULL when the class name is NULL; the count is NULL when
    the course has no activities.
    """
    counts = activities.groupBy("course_id").agg(F.count(F.lit(1)).alias("activity_count"))
    rows = (enrollment.select("class_id", "user_id")
            .join(users.select("user_id"), "user_id", "left_semi")
            .join(classes.select("class_id", "course_id", "class_name"), "class_id")
            .join(courses.select("course_id", "course_name"), "course_id")
            .join(counts, "course_id", "left"))
    title = F.concat(F.col("course_name"), F.lit("- "), F.col("class_name"))
    return rows.select("user_id", "class_id", "course_id", title.alias("title"), "activity_count")


def course_completion_rate(courses_of_students: DataFrame, completions: DataFrame) -> DataFrame:
    """Completed works as a whole percentage of the course's activities, rounded half up."""
    rows = courses_of_students.join(completions.select("class_id", "user_id", "completed"),
                                    ["class_id", "user_id"], "left")
    completed = F.coalesce(F.col("completed"), F.lit(0)).cast("long")
    rate = F.round(F.try_divide(completed.cast("double") * F.lit(100.0), F.col("activity_count").cast("double")), 0)
    return rows.select("user_id", "class_id", "course_id", completed.alias("completed"), "activity_count",
                       rate.cast("long").alias("completion_rate"))


def course_catalog(courses: DataFrame, activities: DataFrame, solutions: DataFrame) -> DataFrame:
    """Every course with its assignments and its solutions over all activity types (0 if none)."""
    assignments = activities.groupBy("course_id").agg(
        F.count_if(F.col("activity_type") == F.lit(ASSIGNMENT)).alias("assignment_count"))
    solved = solution_counts(solutions, activities, by="course")
    rows = courses.select("course_id", "course_name").join(assignments, "course_id", "left").join(
        solved, "course_id", "left")
    return rows.select("course_id", "course_name", zero_if_null("assignment_count"), zero_if_null("solution_count"))


def course_assignments(activities: DataFrame, solutions: DataFrame) -> DataFrame:
    """Assignment activities of every course with their solution count (0 if none)."""
    rows = (activities.filter(F.col("activity_type") == F.lit(ASSIGNMENT))
            .join(solution_counts(solutions), "activity_id", "left"))
    return rows.select("course_id", "activity_id", "activity_name", zero_if_null("solution_count"))


def first_solutions(solutions: DataFrame) -> DataFrame:
    """Per activity, the text of the solution with the smallest id."""
    return solutions.groupBy("activity_id").agg(F.min_by(F.col("post_text"), F.col("solution_id")).alias("post_text"))


def activity_solutions(activities: DataFrame, courses: DataFrame, solutions: DataFrame) -> DataFrame:
    """Activity and course names, first solution text ('' if none) and whether it is non-empty."""
    rows = (activities.join(courses.select("course_id", "course_name"), "course_id")
            .join(first_solutions(solutions), "activity_id", "left"))
    text = F.coalesce(F.col("post_text"), F.lit(""))
    return rows.select("course_id", "activity_id", "course_name", "activity_name", text.alias("solution_text"),
                       (text != F.lit("")).alias("has_solution"))


def self_check_status(works: DataFrame, users: DataFrame) -> DataFrame:
    """Every stored work with its user's name and stored self-check, as the form shows it."""
    rows = works.join(users.select("user_id", "user_name"), "user_id")
    return rows.select("user_id", "user_name", "class_id", "activity_id", "attachment", "submit_time",
                       "self_check", "self_check_time")


def user_admin_flags(users: DataFrame, user_roles: DataFrame) -> DataFrame:
    """``is_admin`` per user: holds a role named exactly 'Admin'."""
    admins = (user_roles.filter(F.col("role_name") == F.lit(ADMIN_ROLE)).select("user_id").distinct()
              .withColumn("_admin", F.lit(True)))
    rows = users.select("user_id").join(admins, "user_id", "left")
    return rows.select("user_id", F.coalesce(F.col("_admin"), F.lit(False)).alias("is_admin"))


def active_students(works: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (class, user) with a stored work, with the user's real name."""
    pairs = works.select("class_id", "user_id").distinct()
    return pairs.join(users.select("user_id", "real_name"), "user_id").select("class_id", "user_id", "real_name")


def inactive_students(enrollment: DataFrame, works: DataFrame) -> DataFrame:
    """Enrolled (class, user) pairs with no stored work in that class."""
    return (enrollment.select("class_id", "user_id")
            .join(works.select("class_id", "user_id"), ["class_id", "user_id"], "left_anti"))


def roster_reconciliation(roster: DataFrame, active: DataFrame) -> DataFrame:
    """Distinct roster (class, name) with ``has_record``: an active student of that class bears the name.

    Names compare exactly; a NULL name never matches (the equi-join drops it).
    """
    names = roster.select("class_id", "name").distinct()
    known = (active.filter(F.col("real_name").isNotNull())
             .select("class_id", F.col("real_name").alias("name")).distinct().withColumn("_hit", F.lit(True)))
    rows = names.join(known, ["class_id", "name"], "left")
    return rows.select("class_id", "name", F.col("_hit").isNotNull().alias("has_record"))


def student_work_report(works: DataFrame, activities: DataFrame, solutions: DataFrame) -> DataFrame:
    """Per work: activity name, times, self-check, class completions, submission rank, solution count.

    The rank and the completion count come from one sort by class and activity.
    """
    rows = works.select("class_id", "user_id", "activity_id", "submit_time", "self_check", "self_check_time")
    ranked = rank_within(rows, SUBMISSION_GROUP, submission_order(), "submit_rank", "person_completed")
    rows = (ranked.join(activity_names_by_id(activities), "activity_id")
            .join(solution_counts(solutions), "activity_id", "left"))
    return rows.select("class_id", "user_id", "activity_id", "activity_name", "submit_time", "self_check",
                       "self_check_time", "person_completed", "submit_rank", zero_if_null("solution_count"))


def term_report(enrolled: DataFrame, users: DataFrame, completions: DataFrame, activities: DataFrame,
                positions: DataFrame, attendance: DataFrame, scorecard: DataFrame, passed: DataFrame,
                badges: DataFrame) -> DataFrame:
    """One row per distinct ``enrolled(course_id, class_id, user_id)`` with all that the term brought.

    Works, weeks, units and badges are 0 where there are none; standing,
    points and the name are NULL where unknown, the completion rate where the course has no activities.
    """
    student, learner = ["class_id", "user_id"], ["course_id", "class_id", "user_id"]
    count = lambda rows, key, name: rows.groupBy(*key).agg(F.count(F.lit(1)).alias(name))
    points = [f"{track}_points" for track in ("persistence", "engagement", "problem_solving", "social")]
    rows = (enrolled.join(users.select("user_id", "real_name"), "user_id", "left")
            .join(positions.select(*student, "top_percent"), student, "left")
            .join(completions.select(*student, "completed"), student, "left")
            .join(count(attendance, student, "weeks_attended"), student, "left")
            .join(activities.select("course_id", "activities"), "course_id", "left")
            .join(scorecard.select(*learner, *points), learner, "left")
            .join(count(passed, learner, "units_passed"), learner, "left")
            .join(count(badges, learner, "badges"), learner, "left"))
    completed = F.coalesce("completed", F.lit(0))
    rate = F.round(F.try_divide(completed * F.lit(100.0), F.col("activities")), 0).cast("long")
    return rows.select(*learner, "real_name", completed.alias("completed"), rate.alias("completion_rate"), "top_percent",
                       zero_if_null("weeks_attended"), *points, zero_if_null("units_passed"), zero_if_null("badges"))
