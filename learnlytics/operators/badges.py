"""Badges: four level tracks and one badge per passed syllabus unit.

A badge is identified by ``(track, tier)``; its display name lives in a
small catalogue (51 rows) that is only joined when names are wanted.  The
level tracks need no join at all: a learner at level ``L`` earns tiers
``1 .. min(L - 1, 10)``, generated with ``sequence`` and exploded (at most
ten rows per learner and track).

Units are relational division: a learner passes a unit when every distinct
activity of the unit has a cleaned visit by the learner.  The visits are
first reduced to distinct (learner, activity) pairs, joined to the
syllabus on (course, activity), counted per (learner, unit) and compared
with the unit size; no learner is ever paired with activities it did not
visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schemas import BADGE_CATALOG, LEARNER
from ..session import checkpoint_root
from .clean import clean_visits
from .features import VIDEO, activity_totals, features_from_totals, with_video_lengths
from .scoring import LEVEL_GAPS, Weights, learner_levels

LEVEL_TIERS = 10     # tiers per level track
UNIT_TIERS = 11      # unit badges: units 0 to 10
UNIT_TRACK = "units"
TRACK_TITLES = {
    "persistence": "Persistence",
    "engagement": "Engagement",
    "problem_solving": "Problem Solving",
    "social": "Social",
}
ROMAN = ["I", "II", "III", "IV", "V", "VI", "VII", "VIII", "IX", "X"]


def badge_catalog(spark: SparkSession) -> DataFrame:
    """``(track, tier, badge)``: ten named tiers per level track and eleven unit badges."""
    rows = [(track, tier, f"{title} {ROMAN[tier - 1]}")
            for track, title in TRACK_TITLES.items() for tier in range(1, LEVEL_TIERS + 1)]
    rows += [(UNIT_TRACK, unit + 1, f"Unit {unit} complete") for unit in range(UNIT_TIERS)]
    return spark.createDataFrame(rows, BADGE_CATALOG)


def with_badge_names(badges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach display names; the catalogue is a fixed 51-row table, safe to broadcast."""
    return badges.join(F.broadcast(catalog), ["track", "tier"], "inner").select(*badges.columns, "badge")


def level_badges(levels: DataFrame, wrap_level_zero: bool = False, tiers: int = LEVEL_TIERS) -> DataFrame:
    """Tiers ``1 .. min(level - 1, tiers)`` per learner and level track.

    Levels 0 and 1 earn nothing; ``wrap_level_zero=True`` instead gives level
    0 the first ``tiers - 1`` tiers, as the original slicing rule did.
    """
    top = F.least(F.col("level") - 1, F.lit(tiers))
    if wrap_level_zero:
        top = F.when(F.col("level") == 0, F.lit(tiers - 1)).otherwise(top)
    earned = F.when(top >= 1, F.sequence(F.lit(1), top.cast("int"))).otherwise(F.array().cast("array<int>"))
    return levels.select(*LEARNER, "track", F.explode(earned).alias("tier"))


def unit_activities(syllabus: DataFrame) -> DataFrame:
    """Each unit's distinct activities, ascending, with the unit size."""
    return (syllabus.groupBy("course_id", "unit")
            .agg(F.sort_array(F.collect_set("activity_id")).alias("activity_ids"))
            .select("course_id", "unit", "activity_ids", F.size("activity_ids").cast("long").alias("unit_size")))


def population_of(visits: DataFrame, population: str = "video") -> DataFrame:
    """Distinct learners of cleaned visits: with a video visit, or (``'all'``) with any visit."""
    if population == "video":
        visits = visits.filter(F.col("activity_type") == F.lit("video"))
    elif population != "all":
        raise ValueError(f"population must be 'video' or 'all', not {population!r}")
    return visits.select(*LEARNER).distinct()


def unit_progress(visits: DataFrame, syllabus: DataFrame, learners: DataFrame | None = None) -> DataFrame:
    """Per (learner, unit) the learner touched: distinct unit activities visited and the unit size.

    ``visits`` are cleaned visits; ``learners``
    optionally restricts the result to a population (a semi join on the
    learner key).
    """
    listed = syllabus.select("course_id", "unit", "activity_id").distinct()
    sizes = listed.groupBy("course_id", "unit").agg(F.count(F.lit(1)).alias("unit_size"))
    visited = visits.select(*LEARNER, "activity_id").distinct()
    hits = (visited.join(listed, ["course_id", "activity_id"])
            .groupBy(*LEARNER, "unit").agg(F.count(F.lit(1)).alias("hits")))
    progress = hits.join(sizes, ["course_id", "unit"])
    if learners is not None:
        progress = progress.join(learners.select(*LEARNER), LEARNER, "left_semi")
    return progress


def units_passed(visits: DataFrame, syllabus: DataFrame, learners: DataFrame | None = None) -> DataFrame:
    """(learner, unit) for every unit whose activities the learner all visited.

    The population restriction is applied to the passed units only, the
    smallest set on the way, so its join shuffles the fewest rows.
    """
    passed = unit_progress(visits, syllabus).filter(F.col("hits") == F.col("unit_size")).select(*LEARNER, "unit")
    if learners is not None:
        passed = passed.join(learners.select(*LEARNER), LEARNER, "left_semi")
    return passed


def units_passed_by_visits(visits: DataFrame, syllabus: DataFrame, population: str = "video") -> DataFrame:
    """:func:`units_passed` straight from cleaned visits, for learners with a video visit or (``'all'``) with any.

    One scan gives each learner a bitmap of the syllabus activities visited
    and whether a video was among the visits.  The activities of a course are
    numbered and 64 of them share a word, so visits shrink to a few words per
    learner before they are shuffled.
    """
    if population not in ("video", "all"):
        raise ValueError(f"population must be 'video' or 'all', not {population!r}")
    listed = syllabus.select("course_id", "unit", "activity_id").distinct()
    number = F.row_number().over(Window.partitionBy("course_id").orderBy("activity_id")) - 1
    bits = listed.select("course_id", "activity_id").distinct().select(
        "course_id", "activity_id", F.floor(number / 64).cast("int").alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(number, F.lit(64)).cast("int")).alias("bit"))
    masks = (listed.join(bits, ["course_id", "activity_id"]).groupBy("course_id", "unit", "word").agg(F.bit_or("bit").alias("mask"))
             .groupBy("course_id", "unit").agg(F.collect_list(F.struct("word", "mask")).alias("masks")))
    words = visits.join(bits, ["course_id", "activity_id"], "left").groupBy(*LEARNER, "word").agg(
        F.bit_or("bit").alias("bits"), F.max(F.col("activity_type") == VIDEO).alias("video"))
    learners = words.groupBy(*LEARNER).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("word").isNotNull(), F.struct("word", "bits")))).alias("visited"),
        F.max("video").alias("video"))
    if population == "video":
        learners = learners.filter("video")
    whole = F.forall("masks", lambda m: F.coalesce(F.col("visited")[m["word"]], F.lit(0))
                     .bitwiseAND(m["mask"]) == m["mask"])
    return learners.join(masks, "course_id").filter(whole).select(*LEARNER, "unit")


def unit_pass_rates(visits: DataFrame, syllabus: DataFrame, learners: DataFrame | None = None) -> DataFrame:
    """Per course and unit: learners who visited any of its activities, those who passed, the rate."""
    progress = unit_progress(visits, syllabus, learners)
    rates = progress.groupBy("course_id", "unit").agg(
        F.max("unit_size").alias("unit_size"),
        F.count(F.lit(1)).alias("learners_started"),
        F.count_if(F.col("hits") == F.col("unit_size")).alias("learners_passed"))
    return rates.withColumn("pass_rate", F.col("learners_passed").cast("double") / F.col("learners_started"))


def unit_badges(passed: DataFrame, tiers: int = UNIT_TIERS) -> DataFrame:
    """Passing unit ``u`` (0-based) earns tier ``u + 1`` of the unit track; others earn nothing."""
    return (passed.filter((F.col("unit") >= 0) & (F.col("unit") < tiers))
            .select(*LEARNER, F.lit(UNIT_TRACK).alias("track"), (F.col("unit") + 1).cast("int").alias("tier")))


def badges_of(features: DataFrame, passed: DataFrame, wrap_level_zero: bool = False, weights: Weights = Weights(),
              gaps: tuple[float, ...] = LEVEL_GAPS) -> DataFrame:
    """Every earned badge of learners with these features and passed units."""
    return level_badges(learner_levels(features, weights, gaps), wrap_level_zero).unionByName(unit_badges(passed))


def award_badges(log: DataFrame, video_lengths: DataFrame, syllabus: DataFrame, wrap_level_zero: bool = False,
                 population: str = "video", weights: Weights = Weights(),
                 gaps: tuple[float, ...] = LEVEL_GAPS, catalog: DataFrame | None = None) -> DataFrame:
    """Every earned badge as ``(learner, track, tier)``, for all learners at once.

    With ``catalog`` (see :func:`badge_catalog`), each badge also carries its
    display name.

    The log is scanned once: its per-(learner, activity) totals are written
    to the session's checkpoint folder (which also cuts the lineage, so a
    lost executor does not recompute the scan) and feed both the features
    behind the level tracks and the visited activities behind the units.
    """
    checkpoint_root(log.sparkSession)
    totals = activity_totals(with_video_lengths(clean_visits(log), video_lengths)).checkpoint()
    features = features_from_totals(totals, population)
    earned = badges_of(features, units_passed(totals, syllabus, features), wrap_level_zero, weights, gaps)
    return earned if catalog is None else with_badge_names(earned, catalog)


def class_badge_counts(badges: DataFrame) -> DataFrame:
    """Learners of each course and class holding each badge.

    A learner holds a badge at most once, so a plain (partial) count is the
    number of distinct learners.
    """
    return (badges.groupBy("course_id", "class_id", "track", "tier")
            .agg(F.count(F.lit(1)).alias("learners")))
