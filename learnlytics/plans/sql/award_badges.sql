with v as (select * from access_log where duration_s > 5),
len as (select activity_id, arg_max(length_s, source_row) as length_s from video_lengths group by activity_id),
per_activity as (
  select course_id, class_id, user_id, activity_id, count(*) filter (where activity_type = 'video') as views
  from v group by all),
rewatch as (
  select course_id, class_id, user_id, count(*) filter (where views >= 2) as rewatched_videos
  from per_activity group by all),
totals as (
  select v.course_id, v.class_id, v.user_id,
    coalesce(sum(duration_s) filter (where activity_type = 'video'), 0)::bigint as video_seconds,
    count(*) filter (where activity_type = 'video') as video_views,
    count(*) filter (where activity_type = 'video' and duration_s > 0.5 * len.length_s) as high_watch_views,
    sum(duration_s)::bigint as online_seconds,
    count(*) filter (where activity_type = 'assignment') as assignment_visits,
    coalesce(sum(duration_s) filter (where activity_type = 'assignment'), 0)::bigint as assignment_seconds,
    count(*) filter (where activity_type = 'discussion') as discussion_visits,
    coalesce(sum(duration_s) filter (where activity_type = 'discussion'), 0)::bigint as discussion_seconds
  from v left join len using (activity_id) group by all),
features as (
  select course_id, class_id, user_id, video_seconds, video_views, rewatched_videos, high_watch_views,
    online_seconds, assignment_visits, assignment_seconds, discussion_visits, discussion_seconds
  from totals join rewatch using (course_id, class_id, user_id) where video_views > 0),
points as (
  select course_id, class_id, user_id,
    floor(online_seconds::double / 60 / 30)::bigint as persistence_points,
    floor(video_seconds::double / 60 / 10 + 2.0 * rewatched_videos + 1.0 * high_watch_views)::bigint as engagement_points,
    floor(video_seconds::double / 60 / 10)::bigint as e_time, floor(2.0 * rewatched_videos)::bigint as e_rewatch,
    floor(1.0 * high_watch_views)::bigint as e_watch,
    floor(3.0 * assignment_visits + assignment_seconds::double / 60 / 10)::bigint as problem_solving_points,
    floor(3.0 * assignment_visits)::bigint as p_submit, floor(assignment_seconds::double / 60 / 10)::bigint as p_time,
    floor(1.0 * discussion_visits + discussion_seconds::double / 60 / 5)::bigint as social_points,
    floor(1.0 * discussion_visits)::bigint as s_visit, floor(discussion_seconds::double / 60 / 5)::bigint as s_time
  from features),
levels as (
  select course_id, class_id, user_id, 'persistence' as track, persistence_points as points,
         round_even(persistence_points / 10.0, 0)::bigint as level from points
  union all select course_id, class_id, user_id, 'engagement', engagement_points,
         round_even(engagement_points / 30.0, 0)::bigint from points
  union all select course_id, class_id, user_id, 'problem_solving', problem_solving_points,
         round_even(problem_solving_points / 40.0, 0)::bigint from points
  union all select course_id, class_id, user_id, 'social', social_points,
         round_even(social_points / 3.0, 0)::bigint from points),
level_badges as (
  select course_id, class_id, user_id, track, unnest(generate_series(1, least(level - 1, 10)))::int as tier
  from levels where level >= 2),
units as (
  select distinct course_id, unit, activity_id from syllabus),
unit_sizes as (select course_id, unit, count(*) as unit_size from units group by all),
visited as (select distinct course_id, class_id, user_id, activity_id from access_log where duration_s > 5),
learners as (select distinct course_id, class_id, user_id from access_log where duration_s > 5 and activity_type = 'video'),
passed as (
  select h.course_id, h.class_id, h.user_id, h.unit from (
    select course_id, class_id, user_id, unit, count(*) as hits
    from visited join units using (course_id, activity_id) group by all) h
  join unit_sizes s on s.course_id = h.course_id and s.unit = h.unit and s.unit_size = h.hits
  where (h.course_id, h.class_id, h.user_id) in (select (course_id, class_id, user_id) from learners)),
badges as (
  select * from level_badges
  union all
  select course_id, class_id, user_id, 'units', (unit + 1)::int from passed where unit between 0 and 10)
select * from badges
