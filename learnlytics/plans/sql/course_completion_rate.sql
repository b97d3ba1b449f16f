with lan as (select course_id, activity_id, activity_name, activity_type from (
  select *, row_number() over (partition by course_id, activity_id
                               order by enter_ms desc, activity_name desc, activity_type desc) as rn
  from access_log where activity_name is not null and activity_name <> '[object Object]') where rn = 1),
lcn as (select course_id, course_name from (
  select *, row_number() over (partition by course_id order by enter_ms desc, course_name desc) as rn
  from access_log where course_name is not null and course_name <> 'undefined') where rn = 1),
lcl as (select course_id, class_id, class_name from (
  select *, row_number() over (partition by class_id order by enter_ms desc, class_name desc, course_id desc) as rn
  from access_log where class_name is not null) where rn = 1),
student_courses as (
  select e.user_id, e.class_id, k.course_id, n.course_name || '- ' || k.class_name as title, a.activity_count
  from (select distinct class_id, user_id from access_log) e
  join lcl k using (class_id)
  join lcn n on n.course_id = k.course_id
  left join (select course_id, count(*) as activity_count from lan group by course_id) a on a.course_id = k.course_id
  where e.user_id in (select user_id from users)),
completions as (select class_id, user_id, count(*) as completed from student_works group by all)
select s.user_id, s.class_id, s.course_id, coalesce(c.completed, 0) as completed, s.activity_count,
  round(coalesce(c.completed, 0) * 100.0 / s.activity_count)::bigint as completion_rate
from student_courses s left join completions c on c.class_id = s.class_id and c.user_id = s.user_id
