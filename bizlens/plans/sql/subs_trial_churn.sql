WITH dl AS (SELECT DISTINCT * FROM plan_changes), sp AS (SELECT *, LEAD(plan_id) OVER w AS nxt, LEAD(start_date) OVER w AS nxt_date FROM dl WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)), a AS (SELECT COUNT(*) FILTER (WHERE plan_id = 0 AND nxt = 4) AS c, COUNT(DISTINCT customer_id) AS n FROM sp)
SELECT c AS customers_churned, CAST(CAST(sign(c) * sign(n) * ((2 * abs(CAST(c AS HUGEINT)) * 1000 + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 10 AS DECIMAL(20,1)) AS churn_percentage FROM a
