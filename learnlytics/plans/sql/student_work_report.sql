with lan as (select course_id, activity_id, activity_name, activity_type from (
  select *, row_number() over (partition by course_id, activity_id
                               order by enter_ms desc, activity_name desc, activity_type desc) as rn
  from access_log where activity_name is not null and activity_name <> '[object Object]') where rn = 1),
names as (select activity_id, arg_max(activity_name, course_id) as activity_name from lan group by activity_id),
sc as (select activity_id, count(*) as solution_count from solutions group by activity_id)
select w.class_id, w.user_id, w.activity_id, n.activity_name, w.submit_time, w.self_check, w.self_check_time,
  count(*) over (partition by w.class_id, w.activity_id) as person_completed,
  row_number() over (partition by w.class_id, w.activity_id order by w.submit_time asc nulls first, w.user_id)
    as submit_rank,
  coalesce(sc.solution_count, 0) as solution_count
from student_works w join names n using (activity_id) left join sc using (activity_id)
