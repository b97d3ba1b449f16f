with enrolled as (select distinct class_id, user_id from access_log),
class_courses as (select distinct course_id, class_id from access_log),
course_activities as (
  select distinct course_id, activity_id from access_log where activity_name is distinct from '[object Object]'),
checked as (
  select w.*,
    case when not exists (select 1 from class_courses c where c.class_id = w.class_id) then 'unknown_class'
         when not exists (select 1 from enrolled e where e.class_id = w.class_id and e.user_id = w.user_id)
           then 'not_enrolled'
         when not exists (select 1 from class_courses c join course_activities a using (course_id)
                          where c.class_id = w.class_id and a.activity_id = w.activity_id)
           then 'activity_not_in_course'
    end as reason
  from works_export w)
select * from checked where reason is not null
