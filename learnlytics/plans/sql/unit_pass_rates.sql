with units as (
  select distinct course_id, unit, activity_id from syllabus),
unit_sizes as (select course_id, unit, count(*) as unit_size from units group by all),
visited as (select distinct course_id, class_id, user_id, activity_id from access_log where duration_s > 5),
learners as (select distinct course_id, class_id, user_id from access_log where duration_s > 5 and activity_type = 'video'),
progress as (
  select h.course_id, h.unit, h.hits, s.unit_size from (
    select course_id, class_id, user_id, unit, count(*) as hits
    from visited join units using (course_id, activity_id)
    where (course_id, class_id, user_id) in (select (course_id, class_id, user_id) from learners)
    group by all) h
  join unit_sizes s on s.course_id = h.course_id and s.unit = h.unit)
select course_id, unit, max(unit_size) as unit_size, count(*) as learners_started,
  count(*) filter (where hits = unit_size) as learners_passed,
  (count(*) filter (where hits = unit_size))::double / count(*) as pass_rate
from progress group by course_id, unit
