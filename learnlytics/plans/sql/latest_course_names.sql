select course_id, course_name from (
  select *, row_number() over (partition by course_id order by enter_ms desc, course_name desc) as rn
  from access_log where course_name is not null and course_name <> 'undefined') where rn = 1
