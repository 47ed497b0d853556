WITH trips AS (
  SELECT runner_id, CAST(epoch(try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS s, TRY_CAST(regexp_extract(duration, '^\s*(\d+)', 1) AS BIGINT) * 60 AS n
  FROM runner_orders WHERE coalesce(cancellation, '') IN ('', 'null')
), busy AS (
  SELECT DISTINCT runner_id, unnest(range(s, s + n)) AS second FROM trips WHERE n > 0 AND s IS NOT NULL
), seconds AS (SELECT second, count(*) AS couriers FROM busy GROUP BY second)
SELECT CAST(make_timestamp(second // 3600 * 3600 * 1000000) AS TIMESTAMP) AS hour_start, max(couriers) AS peak_couriers, CAST(sum(couriers) AS BIGINT) AS courier_seconds
FROM seconds GROUP BY ALL
