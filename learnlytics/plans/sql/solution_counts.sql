select activity_id, count(*) as solution_count from solutions group by all
