WITH k AS (SELECT DISTINCT * FROM plan_changes WHERE start_date <= DATE '2020-12-31'),
l AS (SELECT customer_id, plan_id, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn FROM k),
g AS (SELECT plan_id, COUNT(*) AS customers FROM l WHERE rn = 1 GROUP BY plan_id),
tot AS (SELECT COUNT(DISTINCT customer_id) AS n FROM k)
SELECT plan_id, customers, CAST(CAST(sign(customers) * sign(n) * ((2 * abs(CAST(customers AS HUGEINT)) * 1000 + abs(n)) // (2 * abs(NULLIF(n, 0)))) AS DOUBLE) / 10 AS DECIMAL(20,1)) AS churn_percentage FROM g, tot
