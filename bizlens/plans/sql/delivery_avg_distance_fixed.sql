WITH dr AS (SELECT * FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null')), oc AS (SELECT DISTINCT order_id, customer_id FROM pizza_orders),
x AS (SELECT oc.customer_id, CAST(TRY_CAST(regexp_extract(distance, '^\s*(\d+(\.\d+)?)', 1) AS DECIMAL(20,6)) * 1000000 AS BIGINT) AS km FROM dr JOIN oc ON dr.order_id = oc.order_id)
SELECT customer_id, CAST(CAST(sign(SUM(km)) * sign(COUNT(km) * 1000000) * ((2 * abs(CAST(SUM(km) AS HUGEINT)) * 10 + abs(COUNT(km) * 1000000)) // (2 * abs(NULLIF(COUNT(km) * 1000000, 0)))) AS DOUBLE) / 10 AS DECIMAL(20,1)) AS avg_distance FROM x GROUP BY customer_id
