WITH d AS (SELECT customer_id, txn_date, SUM(CASE WHEN txn_type = 'deposit' THEN COALESCE(txn_amount, 0) WHEN txn_type IN ('purchase', 'withdrawal') THEN -COALESCE(txn_amount, 0) ELSE 0 END) AS net FROM account_txns GROUP BY 1, 2),
r AS (SELECT *, SUM(net) OVER (PARTITION BY customer_id ORDER BY txn_date) AS bal,
ROW_NUMBER() OVER (PARTITION BY customer_id, monthname(txn_date) ORDER BY txn_date DESC) AS rn FROM d)
SELECT customer_id, monthname(txn_date) AS month, CAST(bal AS BIGINT) AS closing_balance FROM r WHERE rn = 1
