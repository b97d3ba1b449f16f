select source_row, user_id, activity_id, enter_ms, enter_ms + 1000 * duration_s as leave_ms,
  strftime(make_timestamp(enter_ms * 1000), '%Y-%m-%dT%H:%M:%S') as enter_local,
  strftime(make_timestamp((enter_ms + 1000 * duration_s) * 1000), '%Y-%m-%dT%H:%M:%S') as leave_local
from access_log where duration_s > 5
