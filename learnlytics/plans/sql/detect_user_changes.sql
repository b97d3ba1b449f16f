select * from users_export x
where x.user_name is not null and not exists (
  select 1 from users u
  where u.user_id is not distinct from x.user_id and u.user_name is not distinct from x.user_name
    and u.phone is not distinct from x.phone and u.ssid is not distinct from x.ssid
    and u.real_name is not distinct from x.real_name and u.email is not distinct from x.email
    and u.registered_at is not distinct from x.registered_at)
