with completions as (select class_id, user_id, count(*) as completed from student_works group by all),
moments as (
  select class_id, count(*) as n, stddev_samp(completed) as s, min(completed) as lo, max(completed) as hi
  from completions group by class_id having count(*) >= 2 and stddev_samp(completed) > 0),
grid as (
  select class_id, n, s * pow(n, -0.2) as h, lo, hi, unnest(range(0, 200)) as grid_i from moments),
points as (
  select class_id, grid_i, n, h, (lo - 3 * h) + grid_i * (hi - lo + 6 * h) / 199 as x from grid),
density as (
  select p.class_id, p.grid_i::int as grid_i, p.x,
    sum(exp(-pow((p.x - c.completed) / p.h, 2) / 2)) / (p.n * p.h * sqrt(2 * pi())) as density
  from points p join completions c using (class_id) group by p.class_id, p.grid_i, p.x, p.n, p.h),
peaks as (
  select class_id, x as peak_x, density as peak_density from (
    select *, row_number() over (partition by class_id order by round(density, 12) desc, grid_i asc) as rn from density)
  where rn = 1),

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
select s.class_id, s.user_id, coalesce(c.completed, 0) as completed, s.top_percent, p.peak_x, p.peak_density
from standing s
left join completions c on c.class_id = s.class_id and c.user_id = s.user_id
left join peaks p on p.class_id = s.class_id
