"""Points and levels of the four behaviour tracks.

Points are computed in double precision in the same order of operations as
the scoring rules state them and truncated once, after summing the parts.
Levels divide points by a per-track gap and round half to even (``bround``:
2.5 gives 2, 3.5 gives 4); they are not capped.  All of it is projection on
the feature rows: no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import LEARNER

TRACKS = ["persistence", "engagement", "problem_solving", "social"]


@dataclass(frozen=True)
class Weights:
    """Weights of the scoring rules; the defaults are the platform's."""

    point_gap: float = 30           # persistence: online minutes per point
    time_point: float = 10          # engagement: video minutes per point
    review_point: float = 2         # engagement: points per rewatched video
    watch_point: float = 1          # engagement: points per high-watch view
    submit_point: float = 3         # problem solving: points per assignment visit
    assignment_stay_gap: float = 10  # problem solving: assignment minutes per point
    view_point: float = 1           # social: points per discussion visit
    discussion_stay_gap: float = 5   # social: discussion minutes per point


# Points per level, in track order: persistence, engagement, problem solving, social.
LEVEL_GAPS = (10, 30, 40, 3)


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def _trunc(value: Column) -> Column:
    return F.floor(value).cast("long")


def _minutes_per(seconds: str, gap: float) -> Column:
    return _d(seconds) / F.lit(60.0) / F.lit(float(gap))


def _times(weight: float, count: str) -> Column:
    return F.lit(float(weight)) * _d(count)


def track_parts(w: Weights = Weights()) -> dict[str, tuple[Column, list[tuple[str, Column]]]]:
    """Per track: the truncated total and the named, truncated parts."""
    online = _minutes_per("online_seconds", w.point_gap)
    video = _minutes_per("video_seconds", w.time_point)
    rewatch = _times(w.review_point, "rewatched_videos")
    watch = _times(w.watch_point, "high_watch_views")
    submit = _times(w.submit_point, "assignment_visits")
    stay = _minutes_per("assignment_seconds", w.assignment_stay_gap)
    visit = _times(w.view_point, "discussion_visits")
    talk = _minutes_per("discussion_seconds", w.discussion_stay_gap)
    return {
        "persistence": (_trunc(online), [("points", _trunc(online))]),
        "engagement": (_trunc(video + rewatch + watch),
                       [("time_part", _trunc(video)), ("rewatch_part", _trunc(rewatch)),
                        ("watch_part", _trunc(watch))]),
        "problem_solving": (_trunc(submit + stay), [("submit_part", _trunc(submit)), ("time_part", _trunc(stay))]),
        "social": (_trunc(visit + talk), [("visit_part", _trunc(visit)), ("time_part", _trunc(talk))]),
    }


def _track_points(features: DataFrame, track: str, w: Weights, with_parts: bool) -> DataFrame:
    total, parts = track_parts(w)[track]
    columns = [total.alias(f"{track}_points")]
    if with_parts:
        columns += [part.alias(name) for name, part in parts]
    return features.select(*LEARNER, *columns)


def persistence_points(features: DataFrame, point_gap: float = 30) -> DataFrame:
    """``floor(online_seconds / 60 / point_gap)``."""
    return _track_points(features, "persistence", Weights(point_gap=point_gap), False)


def engagement_points(features: DataFrame, time_point: float = 10, review_point: float = 2,
                      watch_point: float = 1) -> DataFrame:
    """Video time, rewatch and high-watch parts and their truncated sum."""
    w = Weights(time_point=time_point, review_point=review_point, watch_point=watch_point)
    return _track_points(features, "engagement", w, True)


def problem_solving_points(features: DataFrame, submit_point: float = 3, stay_gap: float = 10) -> DataFrame:
    """Assignment-visit and assignment-time parts and their truncated sum."""
    return _track_points(features, "problem_solving", Weights(submit_point=submit_point,
                                                              assignment_stay_gap=stay_gap), True)


def social_points(features: DataFrame, view_point: float = 1, stay_gap: float = 5) -> DataFrame:
    """Discussion-visit and discussion-time parts and their truncated sum."""
    return _track_points(features, "social", Weights(view_point=view_point, discussion_stay_gap=stay_gap), True)


def level_of(points: Column, gap: float) -> Column:
    """``points / gap`` rounded half to even, as bigint."""
    return F.bround(points.cast("double") / F.lit(float(gap)), 0).cast("long")


def learner_scorecard(features: DataFrame, weights: Weights = Weights(),
                      gaps: tuple[float, ...] = LEVEL_GAPS) -> DataFrame:
    """One row per learner: four point totals and their levels."""
    parts = track_parts(weights)
    totals = [parts[t][0].alias(f"{t}_points") for t in TRACKS]
    levels = [level_of(parts[t][0], g).alias(f"{t}_level") for t, g in zip(TRACKS, gaps)]
    return features.select(*LEARNER, *totals, *levels)


def track_rows(features: DataFrame, weights: Weights = Weights(),
               gaps: tuple[float, ...] = LEVEL_GAPS) -> DataFrame:
    """One row per learner and track: ``track, points, level, parts``.

    The four tracks are built as an array of structs and inlined, a
    projection that needs no join or shuffle.
    """
    parts = track_parts(weights)
    rows = []
    for track, gap in zip(TRACKS, gaps):
        total, named = parts[track]
        rows.append(F.struct(F.lit(track).alias("track"), total.alias("points"), level_of(total, gap).alias("level"),
                             F.array(*[p for _, p in named]).alias("parts")))
    return features.select(*LEARNER, F.inline(F.array(*rows)))


def learner_levels(features: DataFrame, weights: Weights = Weights(),
                   gaps: tuple[float, ...] = LEVEL_GAPS) -> DataFrame:
    """Level per learner and track, with the points it comes from."""
    return track_rows(features, weights, gaps).select(*LEARNER, "track", "points", "level")


def score_report_lines(features: DataFrame, weights: Weights = Weights(),
                       gaps: tuple[float, ...] = LEVEL_GAPS) -> DataFrame:
    """Four readable score lines per learner: track total, level and parts."""
    rows = track_rows(features, weights, gaps)
    track_label = F.regexp_replace(F.col("track"), "_", " ")
    parts_text = F.array_join(F.transform(F.col("parts"), lambda p: p.cast("string")), ", ")
    line = F.format_string("User %d scored %d %s points, level %d (parts: %s).",
                           F.col("user_id"), F.col("points"), track_label, F.col("level"), parts_text)
    return rows.select(*LEARNER, "track", "points", "level", "parts", line.alias("line"))
