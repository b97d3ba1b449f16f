with enrolled as (select distinct class_id, user_id from access_log),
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
                where k.class_id = c.class_id and a.activity_id = c.activity_id))
select w.user_id, w.class_id, w.activity_id,
  case when v.user_id is null then w.attachment else v.attachment end as attachment,
  w.content_text,
  case when v.user_id is null then w.submit_time else v.submit_time end as submit_time,
  w.self_check, w.self_check_time
from student_works w
left join valid v on v.user_id = w.user_id and v.class_id = w.class_id and v.activity_id = w.activity_id
union all
select v.user_id, v.class_id, v.activity_id, v.attachment, null, v.submit_time, null, null
from valid v
where not exists (select 1 from student_works w
                  where w.user_id = v.user_id and w.class_id = v.class_id and w.activity_id = v.activity_id)
