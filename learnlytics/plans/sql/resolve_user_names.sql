select t.user_name, (select min(u.user_id) from users u
                      where lower(rtrim(u.user_name)) = lower(rtrim(t.user_name))) as user_id
from (select distinct user_name from self_check_answers where user_name is not null) t
