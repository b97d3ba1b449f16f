select * from access_log
where course_name is distinct from 'undefined'
  and activity_name is distinct from '[object Object]'
