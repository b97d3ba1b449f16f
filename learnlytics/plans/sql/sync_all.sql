with user_candidates as (
  select * exclude (source_row, rn) from (
    select *, row_number() over (partition by user_id order by source_row desc) as rn
    from users_export where user_name is not null) where rn = 1),
user_actions as (
  select case when u.user_id is null then 'inserted'
              when c.user_name is distinct from u.user_name or c.phone is distinct from u.phone
                or c.ssid is distinct from u.ssid or c.real_name is distinct from u.real_name
                or c.email is distinct from u.email or c.registered_at is distinct from u.registered_at
              then 'updated' else 'unchanged' end as action
  from user_candidates c left join users u using (user_id)),
enrolled as (select distinct class_id, user_id from access_log),
class_courses as (select distinct course_id, class_id from access_log),
course_activities as (
  select distinct course_id, activity_id from access_log where activity_name is distinct from '[object Object]'),
candidates as (
  select * exclude (rn) from (
    select *, row_number() over (partition by user_id, class_id, activity_id
                                 order by submit_time desc nulls last, source_row desc) as rn
    from works_export) where rn = 1),
valid as (
  select c.* from candidates c
  where exists (select 1 from enrolled e where e.class_id = c.class_id and e.user_id = c.user_id)
    and exists (select 1 from class_courses k join course_activities a using (course_id)
                where k.class_id = c.class_id and a.activity_id = c.activity_id)),
work_actions as (
  select case when w.user_id is null then 'inserted'
              when v.attachment is distinct from w.attachment or v.submit_time is distinct from w.submit_time
              then 'updated' else 'unchanged' end as action
  from valid v left join student_works w
    on w.user_id = v.user_id and w.class_id = v.class_id and w.activity_id = v.activity_id),
actions as (
  select 'users' as table_name, action from user_actions
  union all select 'courses', 'inserted' from (select course_id, course_name from (
  select *, row_number() over (partition by course_id order by enter_ms desc, course_name desc) as rn
  from access_log where course_name is not null and course_name <> 'undefined') where rn = 1)
  union all select 'activities', 'inserted' from (select course_id, activity_id, activity_name, activity_type from (
  select *, row_number() over (partition by course_id, activity_id
                               order by enter_ms desc, activity_name desc, activity_type desc) as rn
  from access_log where activity_name is not null and activity_name <> '[object Object]') where rn = 1)
  union all select 'classes', 'inserted' from (select course_id, class_id, class_name from (
  select *, row_number() over (partition by class_id order by enter_ms desc, class_name desc, course_id desc) as rn
  from access_log where class_name is not null) where rn = 1)
  union all select 'enrollment', 'inserted' from (select distinct class_id, user_id from access_log)
  union all select 'student_works', action from work_actions
  union all select 'student_works', 'rejected' from candidates
    where (user_id, class_id, activity_id) not in (select (user_id, class_id, activity_id) from valid)),
wanted as (
  select t.table_name, a.action from
    (values ('users'), ('courses'), ('activities'), ('classes'), ('enrollment'), ('student_works')) t(table_name),
    (values ('inserted'), ('updated'), ('unchanged')) a(action)
  union all select 'student_works', 'rejected')
select w.table_name, w.action, count(x.action) as rows
from wanted w left join actions x on x.table_name = w.table_name and x.action = w.action
group by w.table_name, w.action
