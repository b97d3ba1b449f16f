with lan as (select course_id, activity_id, activity_name, activity_type from (
  select *, row_number() over (partition by course_id, activity_id
                               order by enter_ms desc, activity_name desc, activity_type desc) as rn
  from access_log where activity_name is not null and activity_name <> '[object Object]') where rn = 1)
select a.course_id, a.activity_id, a.activity_name,
  (select count(*) from solutions s where s.activity_id = a.activity_id) as solution_count
from lan a where a.activity_type = 'assignment'
