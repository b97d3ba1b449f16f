select class_id, user_id, isoyear(submit_time)::int as iso_year, week(submit_time)::int as iso_week,
  count(*) as submissions
from student_works where submit_time is not null group by all
