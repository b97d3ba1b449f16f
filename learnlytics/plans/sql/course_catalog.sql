with lan as (select course_id, activity_id, activity_name, activity_type from (
  select *, row_number() over (partition by course_id, activity_id
                               order by enter_ms desc, activity_name desc, activity_type desc) as rn
  from access_log where activity_name is not null and activity_name <> '[object Object]') where rn = 1), lcn as (select course_id, course_name from (
  select *, row_number() over (partition by course_id order by enter_ms desc, course_name desc) as rn
  from access_log where course_name is not null and course_name <> 'undefined') where rn = 1)
select n.course_id, n.course_name,
  (select count(*) from lan a where a.course_id = n.course_id and a.activity_type = 'assignment') as assignment_count,
  (select count(*) from solutions s join lan a using (activity_id) where a.course_id = n.course_id) as solution_count
from lcn n
