WITH d AS (SELECT region_id, customer_id, node_id, SUM(date_diff('day', start_date, end_date)) AS days
FROM node_allocations WHERE year(end_date) <> 9999 GROUP BY 1, 2, 3),
r AS (SELECT region_id, days, ROW_NUMBER() OVER (PARTITION BY region_id ORDER BY days) - 1 AS i,
COUNT(*) OVER (PARTITION BY region_id) AS n FROM d)
SELECT region_id, CAST(CAST(sign(SUM(days)) * sign(COUNT(*)) * ((2 * abs(CAST(SUM(days) AS HUGEINT)) * 10 + abs(COUNT(*))) // (2 * abs(NULLIF(COUNT(*), 0)))) AS DOUBLE) / 10 AS DECIMAL(20,1)) AS avg_days, CAST(round(CAST(MAX(CASE WHEN i = floor((CAST(0.5 AS DECIMAL(10,4)) * (n - 1))) THEN days END) AS DECIMAL(38,6)) + MAX((CAST(0.5 AS DECIMAL(10,4)) * (n - 1)) - floor((CAST(0.5 AS DECIMAL(10,4)) * (n - 1)))) * (MAX(CASE WHEN i = ceil((CAST(0.5 AS DECIMAL(10,4)) * (n - 1))) THEN days END) - MAX(CASE WHEN i = floor((CAST(0.5 AS DECIMAL(10,4)) * (n - 1))) THEN days END)), 1) AS DECIMAL(20,1)) AS median,
CAST(round(CAST(MAX(CASE WHEN i = floor((CAST(0.8 AS DECIMAL(10,4)) * (n - 1))) THEN days END) AS DECIMAL(38,6)) + MAX((CAST(0.8 AS DECIMAL(10,4)) * (n - 1)) - floor((CAST(0.8 AS DECIMAL(10,4)) * (n - 1)))) * (MAX(CASE WHEN i = ceil((CAST(0.8 AS DECIMAL(10,4)) * (n - 1))) THEN days END) - MAX(CASE WHEN i = floor((CAST(0.8 AS DECIMAL(10,4)) * (n - 1))) THEN days END)), 1) AS DECIMAL(20,1)) AS percentile_80, CAST(round(CAST(MAX(CASE WHEN i = floor((CAST(0.95 AS DECIMAL(10,4)) * (n - 1))) THEN days END) AS DECIMAL(38,6)) + MAX((CAST(0.95 AS DECIMAL(10,4)) * (n - 1)) - floor((CAST(0.95 AS DECIMAL(10,4)) * (n - 1)))) * (MAX(CASE WHEN i = ceil((CAST(0.95 AS DECIMAL(10,4)) * (n - 1))) THEN days END) - MAX(CASE WHEN i = floor((CAST(0.95 AS DECIMAL(10,4)) * (n - 1))) THEN days END)), 1) AS DECIMAL(20,1)) AS percentile_95 FROM r GROUP BY region_id
