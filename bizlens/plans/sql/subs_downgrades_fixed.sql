WITH dl AS (SELECT DISTINCT * FROM plan_changes), sp AS (SELECT *, LEAD(plan_id) OVER w AS nxt, LEAD(start_date) OVER w AS nxt_date FROM dl WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id))
SELECT COUNT(*) FILTER (WHERE plan_id = 2 AND nxt = 1 AND year(nxt_date) = 2020) AS count FROM sp
