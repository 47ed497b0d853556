SELECT COUNT(DISTINCT user_id) AS count FROM web_users
