WITH dl AS (SELECT DISTINCT * FROM plan_changes WHERE year(start_date) = 2020),
sp AS (SELECT *, LEAD(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS nxt FROM dl)
SELECT COUNT(*) FILTER (WHERE plan_id = 2 AND nxt = 1) AS count FROM sp
