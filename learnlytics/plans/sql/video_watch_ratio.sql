with len as (select activity_id, arg_max(length_s, source_row) as length_s from video_lengths group by activity_id)
select source_row, course_id, class_id, user_id, activity_id, duration_s, length_s,
  case when length_s <> 0 then duration_s::double / length_s end as watch_ratio
from access_log left join len using (activity_id)
where duration_s > 5 and activity_type = 'video'
