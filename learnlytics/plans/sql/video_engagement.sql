with len as (select activity_id, arg_max(length_s, source_row) as length_s from video_lengths group by activity_id),
v as (
  select v.course_id, v.class_id, v.user_id, v.activity_id, v.duration_s, len.length_s,
    case when len.length_s <> 0 then v.duration_s::double / len.length_s end as watch_ratio
  from access_log v left join len using (activity_id)
  where v.duration_s > 5 and v.activity_type = 'video')
select course_id, activity_id, max(length_s) as length_s,
  count(distinct (class_id, user_id)) as viewers, count(*) as views,
  count(*) filter (where duration_s > 0.5 * length_s) as high_watch_views,
  avg(watch_ratio) as mean_watch_ratio
from v group by course_id, activity_id
