WITH dr AS (SELECT * FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null')), x AS (SELECT runner_id, order_id, CAST(TRY_CAST(trim(trim(distance, '%km')) AS DECIMAL(20,6)) * 1000000 AS BIGINT) AS km, TRY_CAST(regexp_extract(substring(duration, 1, 2), '^\s*(\d+)', 1) AS BIGINT) AS mins FROM dr)
SELECT runner_id, order_id, CAST(CAST(CAST(sign(km) * sign(mins * 1000000) * ((2 * abs(CAST(km AS HUGEINT)) * 100 + abs(mins * 1000000)) // (2 * abs(NULLIF(mins * 1000000, 0)))) AS DOUBLE) / 100 AS DECIMAL(20,2)) * 60 AS DECIMAL(20,2)) AS speed_km_per_hr
FROM x WHERE km IS NOT NULL AND mins IS NOT NULL
