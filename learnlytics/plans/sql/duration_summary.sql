select course_id, class_id, user_id, activity_type, count(*) as visits,
  avg(duration_s) as mean_s, stddev_samp(duration_s) as stddev_s, min(duration_s) as min_s,
  quantile_cont(duration_s, 0.25) as q1_s, quantile_cont(duration_s, 0.5) as median_s,
  quantile_cont(duration_s, 0.75) as q3_s, max(duration_s) as max_s
from access_log where duration_s > 5 group by all
