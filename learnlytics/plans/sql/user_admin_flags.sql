select u.user_id, exists (select 1 from user_roles r where r.user_id = u.user_id and r.role_name = 'Admin')
  as is_admin
from users u
