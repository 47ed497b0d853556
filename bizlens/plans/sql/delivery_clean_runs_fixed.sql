SELECT order_id, runner_id,
CASE WHEN regexp_matches(pickup_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') END AS pickup_time,
CAST(TRY_CAST(regexp_extract(distance, '^\s*(\d+(\.\d+)?)', 1) AS DECIMAL(20,6)) AS DECIMAL(20,2)) AS distance_km, CAST(TRY_CAST(regexp_extract(duration, '^\s*(\d+)', 1) AS BIGINT) AS INTEGER) AS duration_minutes,
CASE WHEN NOT (cancellation IS NULL OR cancellation IN ('', 'null')) THEN cancellation END AS cancellation FROM runner_orders
