"""Behaviour features per learner from cleaned visits.

A learner is ``(course_id, class_id, user_id)``.  Every feature is a
conditional aggregate over the cleaned visits, so the nine features of
:func:`learner_features` come from one scan of the log and two partial
aggregations: by (learner, activity), then by learner.  Both combine
map-side, so a heavy learner or a hot activity costs little shuffle.

The video-length lookup is one row per video and grows only with the
catalogue of courses; it is joined without a hint, so adaptive execution
broadcasts it when its measured size is small and falls back to a
shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import epoch_ms_to_wall_clock, iso_text, iso_week, iso_year
from ..schemas import LEARNER
from .clean import clean_visits

VIDEO, ASSIGNMENT, DISCUSSION = "video", "assignment", "discussion"

FEATURE_COLUMNS = [
    "video_seconds", "video_views", "rewatched_videos", "high_watch_views", "online_seconds",
    "assignment_visits", "assignment_seconds", "discussion_visits", "discussion_seconds",
]


def _is(kind: str) -> Column:
    return F.col("activity_type") == F.lit(kind)


def _sum_if(condition: Column, value: str = "duration_s") -> Column:
    return F.sum(F.when(condition, F.col(value)))


def latest_video_lengths(video_lengths: DataFrame) -> DataFrame:
    """One length per activity: the row with the greatest ``source_row`` wins."""
    return video_lengths.groupBy("activity_id").agg(
        F.max_by(F.col("length_s"), F.col("source_row")).alias("length_s"))


def video_watch_ratio(visits: DataFrame, video_lengths: DataFrame) -> DataFrame:
    """Each video visit with its video's length and ``duration_s / length_s``.

    Both are NULL for an unknown video; the ratio is NULL for a zero length.
    """
    lengths = latest_video_lengths(video_lengths)
    videos = visits.filter(_is(VIDEO)).select("source_row", *LEARNER, "activity_id", "duration_s")
    joined = videos.join(lengths, "activity_id", "left")
    ratio = F.when(F.col("length_s") != 0, F.col("duration_s").cast("double") / F.col("length_s").cast("double"))
    return joined.select("source_row", *LEARNER, "activity_id", "duration_s", "length_s", ratio.alias("watch_ratio"))


def high_watch_condition(ratio: float = 0.5) -> Column:
    """A video visit longer than ``ratio`` of the video; a zero length always counts."""
    return F.col("duration_s") > F.lit(ratio) * F.col("length_s")


ACTIVITY_TOTALS = ["video_seconds", "video_views", "high_watch_views", "online_seconds",
                   "assignment_visits", "assignment_seconds", "discussion_visits", "discussion_seconds"]


def with_video_lengths(visits: DataFrame, video_lengths: DataFrame, kept: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned visits with the latest known length of their video (NULL if unknown) and the columns ``kept``."""
    return (visits.select(*LEARNER, "activity_id", "activity_type", "duration_s", *kept)
            .join(latest_video_lengths(video_lengths), "activity_id", "left"))


def activity_totals(visits: DataFrame, ratio: float = 0.5, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (learner, activity), and per value of ``by``: the counts and sums the features are made of.

    ``visits`` carry ``length_s`` (see :func:`with_video_lengths`).  The
    columns are plain sums and counts, so totals of two batches add up.
    """
    video = _is(VIDEO)
    return visits.groupBy(*LEARNER, "activity_id", *by).agg(
        _sum_if(video).alias("video_seconds"),
        F.count_if(video).alias("video_views"),
        F.count_if(video & high_watch_condition(ratio)).alias("high_watch_views"),
        F.sum("duration_s").alias("online_seconds"),
        F.count_if(_is(ASSIGNMENT)).alias("assignment_visits"),
        _sum_if(_is(ASSIGNMENT)).alias("assignment_seconds"),
        F.count_if(_is(DISCUSSION)).alias("discussion_visits"),
        _sum_if(_is(DISCUSSION)).alias("discussion_seconds"),
    )


def features_from_totals(totals: DataFrame, population: str = "video") -> DataFrame:
    """Nine zero-filled features per learner from per-activity totals."""
    per_learner = totals.groupBy(*LEARNER).agg(
        *[F.sum(c).alias(c) for c in ACTIVITY_TOTALS],
        F.count_if(F.col("video_views") >= 2).alias("rewatched_videos"),
    )
    if population == "video":
        per_learner = per_learner.filter(F.col("video_views") > 0)
    elif population != "all":
        raise ValueError(f"population must be 'video' or 'all', not {population!r}")
    return per_learner.select(*LEARNER, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                          for c in FEATURE_COLUMNS])


def learner_features(log: DataFrame, video_lengths: DataFrame, population: str = "video",
                     ratio: float = 0.5, cleaned: bool = False) -> DataFrame:
    """Nine zero-filled features per learner.

    ``population='video'`` keeps learners with a cleaned video visit;
    ``'all'`` keeps everyone with a cleaned visit.  Pass ``cleaned=True``
    when ``log`` already holds cleaned visits.
    """
    visits = log if cleaned else clean_visits(log)
    return features_from_totals(activity_totals(with_video_lengths(visits, video_lengths), ratio), population)


def video_totals(visits: DataFrame) -> DataFrame:
    """``video_seconds`` and ``video_views`` per learner with a video visit."""
    return (visits.filter(_is(VIDEO)).groupBy(*LEARNER)
            .agg(F.sum("duration_s").alias("video_seconds"), F.count(F.lit(1)).alias("video_views")))


def rewatch_counts(visits: DataFrame) -> DataFrame:
    """``rewatched_videos``: distinct videos a learner visited at least twice."""
    per_video = visits.filter(_is(VIDEO)).groupBy(*LEARNER, "activity_id").agg(F.count(F.lit(1)).alias("n"))
    return per_video.groupBy(*LEARNER).agg(F.count_if(F.col("n") >= 2).alias("rewatched_videos"))


def high_watch_counts(visits: DataFrame, video_lengths: DataFrame, ratio: float = 0.5) -> DataFrame:
    """``high_watch_views``: single video visits longer than ``ratio`` of the video."""
    lengths = latest_video_lengths(video_lengths)
    videos = visits.filter(_is(VIDEO)).select(*LEARNER, "activity_id", "duration_s").join(lengths, "activity_id", "left")
    return videos.groupBy(*LEARNER).agg(F.count_if(high_watch_condition(ratio)).alias("high_watch_views"))


def online_time(visits: DataFrame) -> DataFrame:
    """``online_seconds`` over every activity type."""
    return visits.groupBy(*LEARNER).agg(F.sum("duration_s").alias("online_seconds"))


def assignment_effort(visits: DataFrame) -> DataFrame:
    """``assignment_visits`` (page visits, not submissions) and their exact total seconds."""
    return (visits.filter(_is(ASSIGNMENT)).groupBy(*LEARNER)
            .agg(F.count(F.lit(1)).alias("assignment_visits"), F.sum("duration_s").alias("assignment_seconds")))


def discussion_effort(visits: DataFrame) -> DataFrame:
    """``discussion_visits`` and ``discussion_seconds``."""
    return (visits.filter(_is(DISCUSSION)).groupBy(*LEARNER)
            .agg(F.count(F.lit(1)).alias("discussion_visits"), F.sum("duration_s").alias("discussion_seconds")))


def duration_summary(visits: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles per learner and type.

    Quartiles interpolate linearly at position ``(n-1)p``.  The exact
    ``percentile`` aggregate keeps one counter per distinct duration of a
    group and merges map-side, so a hot group costs memory in its distinct
    durations, not in its rows.
    """
    quartiles = F.percentile(F.col("duration_s"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    grouped = visits.groupBy(*LEARNER, "activity_type").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("duration_s").alias("mean_s"),
        F.stddev_samp("duration_s").alias("stddev_s"),
        F.min("duration_s").alias("min_s"),
        quartiles.alias("q"),
        F.max("duration_s").alias("max_s"),
    )
    return grouped.select(*LEARNER, "activity_type", "visits", "mean_s", "stddev_s", "min_s",
                          F.col("q")[0].alias("q1_s"), F.col("q")[1].alias("median_s"),
                          F.col("q")[2].alias("q3_s"), "max_s")


def duration_quartiles_approx(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per learner and type, each an observed duration.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error ``1/accuracy``), for logs too large for exact quantiles.
    """
    probes = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    grouped = visits.groupBy(*LEARNER, "activity_type").agg(
        F.count(F.lit(1)).alias("visits"),
        F.percentile_approx(F.col("duration_s"), probes, accuracy).alias("q"))
    return grouped.select(*LEARNER, "activity_type", "visits",
                          F.col("q")[0].alias("q1_s"), F.col("q")[1].alias("median_s"), F.col("q")[2].alias("q3_s"))


def video_engagement(visits: DataFrame, video_lengths: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Per course and video: its length, learners who watched it, views, high-watch views and
    the mean share of the video a view lasted (over views of a known, non-zero length).

    Aggregated first per (learner, video), then per video: both partial, so
    the hot welcome video is combined map-side like any other.
    """
    ratios = video_watch_ratio(visits, video_lengths)
    per_learner = ratios.groupBy("course_id", "activity_id", *LEARNER[1:]).agg(
        F.count(F.lit(1)).alias("v"),
        F.count_if(high_watch_condition(ratio)).alias("h"),
        F.sum("watch_ratio").alias("r"),
        F.count("watch_ratio").alias("rn"),
        F.max("length_s").alias("length_s"))
    per_video = per_learner.groupBy("course_id", "activity_id").agg(
        F.max("length_s").alias("length_s"),
        F.count(F.lit(1)).alias("viewers"),
        F.sum("v").cast("long").alias("views"),
        F.sum("h").cast("long").alias("high_watch_views"),
        F.try_divide(F.sum("r"), F.sum("rn").cast("double")).alias("mean_watch_ratio"))
    return per_video


def weekly_active_learners(visits: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per class and ISO week (of the visit's date in ``tz``): active learners, visits and seconds.

    Two partial aggregations, by (class, week, user) and then by (class,
    week), instead of a distinct count, so a hot class never gathers its
    users in one task.
    """
    local = epoch_ms_to_wall_clock(F.col("enter_ms"), tz)
    per_user = visits.groupBy("class_id", iso_year(local).alias("iso_year"), iso_week(local).alias("iso_week"),
                              "user_id").agg(F.count(F.lit(1)).alias("v"), F.sum("duration_s").alias("s"))
    return per_user.groupBy("class_id", "iso_year", "iso_week").agg(
        F.count(F.lit(1)).alias("active_learners"), F.sum("v").alias("visits"),
        F.sum("s").cast("long").alias("online_seconds"))


def activity_funnel(log: DataFrame, works: DataFrame, min_seconds: int = 5) -> DataFrame:
    """Per class and activity: learners who opened it, who stayed longer than ``min_seconds``,
    and stored works for it (0 if none)."""
    per_user = log.groupBy("class_id", "activity_id", "user_id").agg(
        F.max(F.coalesce(F.col("duration_s") > F.lit(min_seconds), F.lit(False))).alias("engaged"))
    funnel = per_user.groupBy("class_id", "activity_id").agg(
        F.count(F.lit(1)).alias("visited"), F.count_if(F.col("engaged")).alias("engaged"))
    submitted = works.groupBy("class_id", "activity_id").agg(F.count(F.lit(1)).alias("submitted"))
    return (funnel.join(submitted, ["class_id", "activity_id"], "left")
            .select("class_id", "activity_id", "visited", "engaged",
                    F.coalesce(F.col("submitted"), F.lit(0)).cast("long").alias("submitted")))


def visit_times(visits: DataFrame, tz: str = "UTC") -> DataFrame:
    """Enter and leave instants in epoch ms and as ``yyyy-MM-ddTHH:mm:ss`` in ``tz``."""
    leave = F.col("enter_ms") + F.lit(1000) * F.col("duration_s")
    with_leave = visits.select("source_row", "user_id", "activity_id", "enter_ms", leave.alias("leave_ms"))
    return with_leave.select(
        "*",
        iso_text(epoch_ms_to_wall_clock(F.col("enter_ms"), tz)).alias("enter_local"),
        iso_text(epoch_ms_to_wall_clock(F.col("leave_ms"), tz)).alias("leave_local"),
    )
