select course_id, class_id, user_id, count(*) as discussion_visits,
  sum(duration_s)::bigint as discussion_seconds
from access_log where duration_s > 5 and activity_type = 'discussion' group by all
