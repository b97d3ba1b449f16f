select class_id, user_id, count(*) as completed from student_works group by all
