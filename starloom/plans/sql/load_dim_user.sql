{{staged_load}} SELECT * FROM all_users
