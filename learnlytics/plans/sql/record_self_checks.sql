with names as (
  select t.user_name, (select min(u.user_id) from users u
                       where lower(rtrim(u.user_name)) = lower(rtrim(t.user_name))) as user_id
  from (select distinct user_name from self_check_answers where user_name is not null) t),
winners as (
  select user_id, class_id, activity_id, self_check, answered_at from (
    select n.user_id, a.class_id, a.activity_id, a.self_check, a.answered_at,
      row_number() over (partition by n.user_id, a.class_id, a.activity_id
                         order by a.answered_at desc, a.answer_id desc) as rn
    from self_check_answers a join names n using (user_name)
    where n.user_id is not null and a.self_check in ('same', 'different', 'better', 'close', 'none'))
  where rn = 1)
select w.user_id, w.class_id, w.activity_id, w.attachment, w.content_text, w.submit_time,
  case when a.user_id is null then w.self_check else a.self_check end as self_check,
  case when a.user_id is null then w.self_check_time else a.answered_at end as self_check_time
from student_works w
left join winners a on a.user_id = w.user_id and a.class_id = w.class_id and a.activity_id = w.activity_id
