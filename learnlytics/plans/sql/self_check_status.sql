select w.user_id, u.user_name, w.class_id, w.activity_id, w.attachment, w.submit_time, w.self_check,
  w.self_check_time
from student_works w join users u using (user_id)
