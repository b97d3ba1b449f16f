with completions as (select class_id, user_id, count(*) as completed from student_works group by all)
select class_id, user_id, completed,
  row_number() over (partition by class_id order by completed desc, user_id asc) as position
from completions
