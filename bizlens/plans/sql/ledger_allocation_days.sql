WITH d AS (SELECT customer_id, node_id, SUM(date_diff('day', start_date, end_date)) AS days
FROM node_allocations WHERE year(end_date) <> 9999 GROUP BY 1, 2)
SELECT CAST(CAST(sign(SUM(days)) * sign(COUNT(*)) * ((2 * abs(CAST(SUM(days) AS HUGEINT)) * 10 + abs(COUNT(*))) // (2 * abs(NULLIF(COUNT(*), 0)))) AS DOUBLE) / 10 AS DECIMAL(20,1)) AS avg_days FROM d
