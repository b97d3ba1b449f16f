select w.class_id, w.user_id, u.real_name
from (select distinct class_id, user_id from student_works) w join users u using (user_id)
