select * from users_export where user_name is not null
