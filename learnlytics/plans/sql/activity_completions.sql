select class_id, activity_id, count(*) as completed from student_works group by all
