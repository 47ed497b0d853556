SELECT CAST(CAST(sign(COUNT(cookie_id)) * sign(COUNT(DISTINCT user_id)) * ((2 * abs(CAST(COUNT(cookie_id) AS HUGEINT)) * 100 + abs(COUNT(DISTINCT user_id))) // (2 * abs(NULLIF(COUNT(DISTINCT user_id), 0)))) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS cookies_per_user FROM web_users
