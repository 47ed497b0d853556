WITH dl AS (SELECT DISTINCT * FROM plan_changes), pairs AS (SELECT date_diff('day', t.start_date, a.start_date) AS days FROM dl t JOIN dl a
ON t.customer_id = a.customer_id AND t.plan_id = 0 AND a.plan_id = 3), b AS (SELECT CASE WHEN days < 0 THEN 0 WHEN days >= 365 THEN 14 ELSE days * 13 // 365 + 1 END AS b FROM pairs)
SELECT CAST((b - 1) * 30 AS VARCHAR) || ' - ' || CAST(b * 30 AS VARCHAR) || ' days' AS bucket, COUNT(*) AS num_of_customers FROM b GROUP BY b
