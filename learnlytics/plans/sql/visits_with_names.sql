with c as (select course_id, enter_ms as ms, max(course_name) as name from access_log
    where course_name <> 'undefined' group by all),
  k as (select class_id, enter_ms as ms, max(class_name) as name from access_log where class_name is not null group by all),
  a as (select course_id, activity_id, enter_ms as ms, max(activity_name) as name from access_log
    where activity_name <> '[object Object]' group by all),
  c1 as (select course_id, arg_min(name, ms) as name from c group by all),
  k1 as (select class_id, arg_min(name, ms) as name from k group by all),
  a1 as (select course_id, activity_id, arg_min(name, ms) as name from a group by all)
select v.source_row, v.user_id, v.course_id, coalesce(c.name, c1.name) as course_name, v.class_id,
  coalesce(k.name, k1.name) as class_name, v.activity_id, coalesce(a.name, a1.name) as activity_name, v.enter_ms
from access_log v
asof left join c on v.course_id = c.course_id and v.enter_ms >= c.ms
asof left join k on v.class_id = k.class_id and v.enter_ms >= k.ms
asof left join a on v.course_id = a.course_id and v.activity_id = a.activity_id and v.enter_ms >= a.ms
left join c1 on v.course_id = c1.course_id
left join k1 on v.class_id = k1.class_id
left join a1 on v.course_id = a1.course_id and v.activity_id = a1.activity_id
