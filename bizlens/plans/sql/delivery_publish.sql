WITH runs AS (
  SELECT coalesce(cancellation, '') NOT IN ('', 'null')
    OR (try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND regexp_matches(distance, '^\s*\d') AND regexp_matches(duration, '^\s*\d')) AS usable
  FROM runner_orders
), judged AS (
  SELECT 'orders' AS table_name, pizza_id IS NOT NULL AND pizza_id IN (SELECT pizza_id FROM pizza_names) AS usable FROM pizza_orders
  UNION ALL SELECT 'runs', coalesce(usable, false) FROM runs
)
SELECT name AS table_name, count(usable) AS rows_read, count_if(usable) AS rows_published, count_if(NOT usable) AS rows_quarantined
FROM (VALUES ('orders'), ('runs')) AS names(name) LEFT JOIN judged ON name = table_name GROUP BY name
