select course_id, class_id, user_id, sum(duration_s)::bigint as video_seconds, count(*) as video_views
from access_log where duration_s > 5 and activity_type = 'video' group by all
