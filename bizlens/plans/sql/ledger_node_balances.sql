WITH months AS (
  SELECT CAST(m AS DATE) AS month, last_day(CAST(m AS DATE)) AS month_end
  FROM generate_series(DATE '2015-01-01', DATE '2021-12-01', INTERVAL 1 MONTH) AS series(m)
), balances AS (
  SELECT customer_id, month, sum(CASE txn_type WHEN 'deposit' THEN 1 WHEN 'purchase' THEN -1 WHEN 'withdrawal' THEN -1 ELSE 0 END * coalesce(txn_amount, 0)) AS balance
  FROM account_txns JOIN months ON txn_date <= month_end
  GROUP BY ALL
), nodes AS (
  SELECT customer_id, month, region_id, node_id
  FROM node_allocations JOIN months ON month_end BETWEEN start_date AND end_date
  QUALIFY row_number() OVER (PARTITION BY customer_id, month ORDER BY start_date DESC, region_id DESC, node_id DESC) = 1
)
SELECT month, region_id, node_id, count(*) AS customers, sum(balance) AS total_balance
FROM balances JOIN nodes USING (customer_id, month)
GROUP BY ALL
