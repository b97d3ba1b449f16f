with per_user as (
  select class_id, activity_id, user_id, bool_or(coalesce(duration_s > 5, false)) as engaged
  from access_log group by all),
submitted as (select class_id, activity_id, count(*) as submitted from student_works group by all)
select f.class_id, f.activity_id, count(*) as visited, count(*) filter (where engaged) as engaged,
  coalesce(max(s.submitted), 0) as submitted
from per_user f left join submitted s using (class_id, activity_id)
group by f.class_id, f.activity_id
