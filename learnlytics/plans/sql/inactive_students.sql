select distinct e.class_id, e.user_id from access_log e
where not exists (select 1 from student_works w where w.class_id = e.class_id and w.user_id = e.user_id)
