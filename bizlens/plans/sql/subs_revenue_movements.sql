WITH months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(start_date))::TIMESTAMP, TIMESTAMP '2022-12-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM plan_changes
), held AS (
  SELECT month, customer_id, arg_max(plan_id, (start_date, plan_id)) AS plan_id
  FROM months JOIN plan_changes ON start_date <= last_day(month) GROUP BY ALL
), worth AS (
  SELECT month, customer_id, CASE plan_id WHEN 1 THEN 9.90 WHEN 2 THEN 19.90 WHEN 3 THEN 16.58 ELSE 0 END::DECIMAL(20,2) AS v FROM held
), pairs AS (
  SELECT w.month, w.v, coalesce(p.v, 0) AS o, coalesce((SELECT max(v) FROM worth x WHERE x.customer_id = w.customer_id AND x.month < w.month), 0) AS most
  FROM worth w LEFT JOIN worth p ON p.customer_id = w.customer_id AND p.month = w.month - INTERVAL 1 MONTH
)
SELECT month, sum(o)::DECIMAL(20,2) AS opening,
  coalesce(sum(v) FILTER (o = 0 AND most = 0), 0)::DECIMAL(20,2) AS new_revenue, coalesce(sum(v) FILTER (o = 0 AND most > 0), 0)::DECIMAL(20,2) AS returned,
  coalesce(sum(v - o) FILTER (o > 0 AND v > o), 0)::DECIMAL(20,2) AS expansion, coalesce(sum(o - v) FILTER (v > 0 AND v < o), 0)::DECIMAL(20,2) AS contraction,
  coalesce(sum(o) FILTER (v = 0), 0)::DECIMAL(20,2) AS churned, sum(v)::DECIMAL(20,2) AS closing
FROM pairs GROUP BY month
