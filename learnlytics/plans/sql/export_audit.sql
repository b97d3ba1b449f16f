with repeated as (
  select 'access_log' as table_name, source_row, row_number() over (partition by user_id, course_id, course_name, class_id, class_name,
    activity_id, activity_name, activity_type, enter_ms, duration_s order by source_row) as place from access_log
  union all select 'works_export', source_row, row_number() over (partition by user_id, class_id, activity_id, attachment, submit_time
    order by source_row) from works_export
  union all select 'users_export', source_row, row_number() over (partition by user_id, user_name, phone, ssid, real_name, email, registered_at
    order by source_row) from users_export
  union all select 'video_lengths', source_row, row_number() over (partition by activity_id, length_s order by source_row) from video_lengths
  union all select 'syllabus', source_row, row_number() over (partition by course_id, unit, activity_id order by source_row) from syllabus
  union all select 'roster', source_row, row_number() over (partition by class_id, student_no, name order by source_row) from roster)
select table_name, source_row, 'repeated' as rule from repeated where place > 1
union all select 'access_log', source_row, 'placeholder_name' from access_log where course_name = 'undefined' or activity_name = '[object Object]'
union all select 'works_export', source_row, 'no_submit_time' from works_export where submit_time is null
union all select 'users_export', source_row, 'no_user_name' from users_export where user_name is null
union all select 'users_export', source_row, 'shared_user_name' from users_export u where exists (select 1 from users_export o
  where lower(rtrim(o.user_name, ' ')) = lower(rtrim(u.user_name, ' ')) and o.user_id <> u.user_id)
union all select 'video_lengths', source_row, 'no_length' from video_lengths where length_s is null or length_s = 0
union all select 'video_lengths', source_row, 'conflicting_length' from video_lengths v where exists (select 1 from video_lengths o
  where o.activity_id = v.activity_id and o.length_s is distinct from v.length_s)
union all select 'syllabus', source_row, 'never_visited' from syllabus s where not exists (select 1 from access_log l
  where l.course_id = s.course_id and l.activity_id = s.activity_id)
union all select 'roster', source_row, 'no_name' from roster where name is null
