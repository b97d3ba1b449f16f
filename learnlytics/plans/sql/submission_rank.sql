select class_id, activity_id, user_id, submit_time,
  row_number() over (partition by class_id, activity_id order by submit_time asc nulls first, user_id) as submit_rank
from student_works
