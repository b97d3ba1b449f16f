select course_id, class_id, class_name from (
  select *, row_number() over (partition by class_id order by enter_ms desc, class_name desc, course_id desc) as rn
  from access_log where class_name is not null) where rn = 1
