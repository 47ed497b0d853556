WITH dr AS (SELECT * FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null')) SELECT COUNT(*) AS successful_orders FROM dr
