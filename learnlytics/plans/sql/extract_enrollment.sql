select distinct class_id, user_id from access_log
