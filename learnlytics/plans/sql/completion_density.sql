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
    select *, row_number() over (partition by class_id order by density desc, grid_i asc) as rn from density)
  where rn = 1)
select * from density
