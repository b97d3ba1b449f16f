select distinct course_id, class_id, class_name from access_log
