select course_id, class_id, user_id, count(*) as assignment_visits,
  sum(duration_s)::bigint as assignment_seconds
from access_log where duration_s > 5 and activity_type = 'assignment' group by all
