with len as (select activity_id, arg_max(length_s, source_row) as length_s from video_lengths group by activity_id)
select course_id, class_id, user_id, count(*) filter (where duration_s > 0.5 * length_s) as high_watch_views
from access_log left join len using (activity_id)
where duration_s > 5 and activity_type = 'video' group by all
