with v as (
  select class_id, user_id, duration_s, make_timestamp(enter_ms * 1000) as t
  from access_log where duration_s > 5),
per_user as (
  select class_id, isoyear(t)::int as iso_year, week(t)::int as iso_week, user_id,
    count(*) as v, sum(duration_s) as s
  from v group by all)
select class_id, iso_year, iso_week, count(*) as active_learners, sum(v)::bigint as visits,
  sum(s)::bigint as online_seconds
from per_user group by all
