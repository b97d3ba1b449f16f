select course_id, class_id, user_id, sum(duration_s)::bigint as online_seconds
from access_log where duration_s > 5 group by all
