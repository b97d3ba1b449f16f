with lan as (select course_id, activity_id, activity_name, activity_type from (
  select *, row_number() over (partition by course_id, activity_id
                               order by enter_ms desc, activity_name desc, activity_type desc) as rn
  from access_log where activity_name is not null and activity_name <> '[object Object]') where rn = 1), lcn as (select course_id, course_name from (
  select *, row_number() over (partition by course_id order by enter_ms desc, course_name desc) as rn
  from access_log where course_name is not null and course_name <> 'undefined') where rn = 1),
first as (select activity_id, arg_min(post_text, solution_id) as post_text from solutions group by activity_id)
select a.course_id, a.activity_id, n.course_name, a.activity_name,
  coalesce(f.post_text, '') as solution_text, coalesce(f.post_text, '') <> '' as has_solution
from lan a join lcn n using (course_id) left join first f using (activity_id)
