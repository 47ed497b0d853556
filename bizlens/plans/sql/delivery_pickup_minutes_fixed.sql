WITH dr AS (SELECT * FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null')), t AS (SELECT order_id, MIN(order_time) AS ot FROM pizza_orders GROUP BY order_id),
l AS (SELECT dr.runner_id, CAST(floor(date_diff('second', t.ot, try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S')) / 60.0) AS BIGINT) AS lag
FROM dr JOIN t ON dr.order_id = t.order_id WHERE try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT runner_id, CAST(CAST(sign(SUM(lag)) * sign(COUNT(lag)) * ((2 * abs(CAST(SUM(lag) AS HUGEINT)) * 10 + abs(COUNT(lag))) // (2 * abs(NULLIF(COUNT(lag), 0)))) AS DOUBLE) / 10 AS DECIMAL(20,1)) AS avg_minutes FROM l GROUP BY runner_id
