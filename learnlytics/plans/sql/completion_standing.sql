with completions as (select class_id, user_id, count(*) as completed from student_works group by all),
ranked as (
  select class_id, user_id, completed,
    row_number() over (partition by class_id order by completed desc, user_id asc) - 1 as position,
    count(*) over (partition by class_id) as students
  from completions),
enrolled as (select distinct class_id, user_id from access_log),
standing as (
  select e.class_id, e.user_id, r.position,
    coalesce(max(r2.students), 0) as students,
    round_even(r.position::double / (r.students + 1) * 100, 0)::bigint as top_percent
  from enrolled e
  left join ranked r on r.class_id = e.class_id and r.user_id = e.user_id
  left join (select class_id, max(students) as students from ranked group by class_id) r2 on r2.class_id = e.class_id
  group by e.class_id, e.user_id, r.position, r.students)
select * from standing
