select source_row, user_id, class_id, activity_id, attachment, submit_time from (
  select *, row_number() over (partition by user_id, class_id, activity_id
                               order by submit_time desc nulls last, source_row desc) as rn
  from works_export) where rn = 1
