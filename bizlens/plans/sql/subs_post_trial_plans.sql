WITH dl AS (SELECT DISTINCT * FROM plan_changes), sp AS (SELECT *, LEAD(plan_id) OVER w AS nxt, LEAD(start_date) OVER w AS nxt_date FROM dl WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id)), tot AS (SELECT COUNT(DISTINCT customer_id) AS n FROM dl),
g AS (SELECT nxt AS next_plan, COUNT(DISTINCT customer_id) AS customer_plan FROM sp WHERE plan_id = 0 GROUP BY nxt)
SELECT next_plan, customer_plan, CAST(CAST(sign(customer_plan) * sign(n) * ((2 * abs(CAST(customer_plan AS HUGEINT)) * 1000 + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 10 AS DECIMAL(20,1)) AS churn_percentage FROM g, tot
