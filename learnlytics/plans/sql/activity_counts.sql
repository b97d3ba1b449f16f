with lan as (select course_id, activity_id, activity_name, activity_type from (
  select *, row_number() over (partition by course_id, activity_id
                               order by enter_ms desc, activity_name desc, activity_type desc) as rn
  from access_log where activity_name is not null and activity_name <> '[object Object]') where rn = 1)
select course_id, count(*) as activities, count(*) filter (where activity_type = 'assignment') as assignments
from lan group by all
