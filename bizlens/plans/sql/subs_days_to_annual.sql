WITH dl AS (SELECT DISTINCT * FROM plan_changes), pairs AS (SELECT date_diff('day', t.start_date, a.start_date) AS days FROM dl t JOIN dl a
ON t.customer_id = a.customer_id AND t.plan_id = 0 AND a.plan_id = 3) SELECT CAST(CAST(sign(SUM(days)) * sign(COUNT(*)) * ((2 * abs(CAST(SUM(days) AS HUGEINT)) * 10 + abs(COUNT(*))) // (2 * abs(NULLIF(COUNT(*), 0)))) AS DOUBLE) / 10 AS DECIMAL(20,1)) AS avg_days_to_annual_upgrade FROM pairs
