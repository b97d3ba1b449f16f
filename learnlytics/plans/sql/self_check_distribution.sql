select activity_id, self_check, count(*) as answers from student_works
where self_check is not null and rtrim(self_check) <> '' group by all
