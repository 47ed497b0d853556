SELECT runner_id, CAST(CAST(sign(COUNT(*) FILTER (WHERE cancellation IS NULL OR cancellation IN ('', 'null'))) * sign(COUNT(*)) * ((2 * abs(CAST(COUNT(*) FILTER (WHERE cancellation IS NULL OR cancellation IN ('', 'null')) AS HUGEINT)) * 100 + abs(COUNT(*))) // (2 * abs(NULLIF(COUNT(*), 0)))) AS DOUBLE) / 1 AS DECIMAL(20,0)) AS delivery_success
FROM runner_orders GROUP BY runner_id
