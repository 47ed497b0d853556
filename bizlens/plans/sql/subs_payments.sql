WITH starts AS (
  SELECT customer_id, start_date, max(plan_id) AS plan_id FROM plan_changes GROUP BY ALL
), held AS (
  SELECT *, least(coalesce(lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) - 1, DATE '2022-12-31'), DATE '2022-12-31') AS last_day
  FROM starts
), prices(plan_id, amount, step) AS (
  VALUES (1, 9.90, 1), (2, 19.90, 1), (3, 199.00, 12)
), due AS (
  SELECT customer_id, CAST(start_date + to_months(CAST(n AS INTEGER)) AS DATE) AS payment_date, plan_id, amount, last_day
  FROM held JOIN prices USING (plan_id), range(0, 240) AS months(n)
  WHERE n % step = 0
)
SELECT customer_id, payment_date, plan_id, amount FROM due WHERE payment_date <= last_day
