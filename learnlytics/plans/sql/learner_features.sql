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
  from totals join rewatch using (course_id, class_id, user_id) where video_views > 0)
select * from features
