select course_id, class_id, user_id, count(*) filter (where n >= 2) as rewatched_videos
from (select course_id, class_id, user_id, activity_id, count(*) as n
      from access_log where duration_s > 5 and activity_type = 'video' group by all) group by all
