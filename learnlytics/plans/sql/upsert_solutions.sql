with winners as (
  select activity_id, arg_max(post_text, (edited_at, edit_id)) as new_text from solution_edits group by activity_id)
select s.solution_id, s.activity_id, case when w.activity_id is not null then w.new_text else s.post_text end as post_text
from solutions s left join winners w using (activity_id)
union all
select w.activity_id * 10 + 1, w.activity_id, w.new_text
from winners w where w.activity_id not in (select activity_id from solutions)
