with ordered as (
  select course_id, class_id, user_id, activity_id, row_number() over w as place, lag(activity_id) over w as previous
  from access_log where duration_s > 5
  window w as (partition by course_id, class_id, user_id order by enter_ms, activity_id)),
steps as (
  select course_id, class_id, user_id, activity_id,
    lead(activity_id) over (partition by course_id, class_id, user_id order by place) as next_activity_id
  from ordered where previous is distinct from activity_id)
select course_id, activity_id, next_activity_id, count(*) as transitions, count(distinct (class_id, user_id)) as learners,
  count(*)::double / sum(count(*)) over (partition by course_id, activity_id) as share
from steps group by course_id, activity_id, next_activity_id
