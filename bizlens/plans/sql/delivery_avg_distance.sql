WITH dr AS (SELECT * FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null')), l AS (SELECT o.customer_id, CAST(TRY_CAST(trim(trim(distance, '%km')) AS DECIMAL(20,6)) * 1000000 AS BIGINT) AS km
FROM pizza_orders o JOIN dr ON o.order_id = dr.order_id)
SELECT customer_id, CAST(CAST(sign(SUM(km)) * sign(COUNT(km) * 1000000) * ((2 * abs(CAST(SUM(km) AS HUGEINT)) * 10 + abs(COUNT(km) * 1000000)) // (2 * abs(NULLIF(COUNT(km) * 1000000, 0)))) AS DOUBLE) / 10 AS DECIMAL(20,1)) AS avg_distance FROM l GROUP BY customer_id
