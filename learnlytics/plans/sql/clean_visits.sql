select * from access_log where duration_s > 5
