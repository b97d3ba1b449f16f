with units as (
  select distinct course_id, unit, activity_id from syllabus),
unit_sizes as (select course_id, unit, count(*) as unit_size from units group by all),
visited as (select distinct course_id, class_id, user_id, activity_id from access_log where duration_s > 5),
learners as (select distinct course_id, class_id, user_id from access_log where duration_s > 5 and activity_type = 'video'),
passed as (
  select h.course_id, h.class_id, h.user_id, h.unit from (
    select course_id, class_id, user_id, unit, count(*) as hits
    from visited join units using (course_id, activity_id) group by all) h
  join unit_sizes s on s.course_id = h.course_id and s.unit = h.unit and s.unit_size = h.hits
  where (h.course_id, h.class_id, h.user_id) in (select (course_id, class_id, user_id) from learners))
select course_id, class_id, user_id, 'units' as track, (unit + 1)::int as tier
from passed where unit between 0 and 10
