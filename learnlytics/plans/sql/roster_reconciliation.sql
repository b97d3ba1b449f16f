with active as (
  select distinct w.class_id, u.real_name from student_works w join users u using (user_id))
select r.class_id, r.name,
  exists (select 1 from active a where a.class_id = r.class_id and a.real_name = r.name) as has_record
from (select distinct class_id, name from roster) r
