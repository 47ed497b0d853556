WITH dr AS (SELECT * FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null')), l AS (SELECT dr.runner_id, date_diff('second', o.order_time, try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S')) AS secs
FROM pizza_orders o JOIN dr ON o.order_id = dr.order_id WHERE try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
m AS (SELECT runner_id, sign(secs) * ((abs(secs) // 60) % 60) AS m FROM l)
SELECT runner_id, CAST(CAST(sign(SUM(m)) * sign(COUNT(m)) * ((2 * abs(CAST(SUM(m) AS HUGEINT)) * 1 + abs(COUNT(m))) // (2 * abs(NULLIF(COUNT(m), 0)))) AS DOUBLE) / 1 AS DECIMAL(20,0)) AS avg_minutes FROM m GROUP BY runner_id
