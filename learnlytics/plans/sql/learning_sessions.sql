with v as (select *, enter_ms + 1000 * duration_s as end_at from access_log where duration_s > 5),
moments as (
  select course_id, class_id, user_id, enter_ms, max(end_at) as end_at from v group by all),
marked as (
  select *, max(end_at) over (partition by course_id, class_id, user_id order by enter_ms
                              rows between unbounded preceding and 1 preceding) as idle_from from moments),
numbered as (
  select *, sum(case when idle_from is null or enter_ms > idle_from + 1800000 then 1 else 0 end)
              over (partition by course_id, class_id, user_id order by enter_ms) as session from marked),
covered as (
  select course_id, class_id, user_id, session, min(enter_ms) as start_ms, max(end_at) as end_ms,
    sum(greatest(end_at - greatest(enter_ms, coalesce(idle_from, enter_ms)), 0))::bigint as active_ms
  from numbered group by all),
counted as (
  select course_id, class_id, user_id, session, count(*) as visits, count(distinct activity_id) as activities,
    sum(duration_s)::bigint as online_seconds
  from v join numbered using (course_id, class_id, user_id, enter_ms) group by all)
select course_id, class_id, user_id, start_ms, end_ms, visits, activities, online_seconds, active_ms
from covered join counted using (course_id, class_id, user_id, session)
