with candidates as (
  select * exclude (source_row, rn) from (
    select *, row_number() over (partition by user_id order by source_row desc) as rn
    from users_export where user_name is not null) where rn = 1)
select c.* from candidates c
union all
select u.* from users u where u.user_id not in (select user_id from candidates)
