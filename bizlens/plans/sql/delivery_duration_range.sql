WITH dr AS (SELECT * FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null')) SELECT CAST(MAX(TRY_CAST(regexp_extract(substring(duration, 1, 2), '^\s*(\d+)', 1) AS BIGINT)) - MIN(TRY_CAST(regexp_extract(substring(duration, 1, 2), '^\s*(\d+)', 1) AS BIGINT)) AS BIGINT) AS range FROM dr
