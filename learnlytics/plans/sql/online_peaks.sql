with v as (select class_id, user_id, enter_ms as a, enter_ms + 1000 * duration_s as b from access_log where duration_s > 5),
  days as (select distinct class_id, enter_ms // 86400000 as day from access_log where duration_s > 5),
  moments as (select class_id, a as ms from v union select class_id, day * 86400000 from days),
  whole as (select distinct ms from moments),
  online as (
    select m.class_id, m.ms, count(distinct v.user_id) as users
    from moments m left join v on v.class_id = m.class_id and v.a <= m.ms and v.b > m.ms group by all
    union all
    select null, m.ms, count(distinct v.user_id) from whole m left join v on v.a <= m.ms and v.b > m.ms group by all),
  peaks as (
    select class_id, ms // 86400000 as day, max(users) as peak_users, arg_min(ms, (-users, ms)) as peak_ms from online group by all),
  shown as (select class_id, day from days union select null, day from days)
select p.class_id, (epoch_ms(p.day * 86400000))::date as day, p.peak_users, p.peak_ms
from peaks p join shown s on s.class_id is not distinct from p.class_id and s.day = p.day
