WITH g AS (SELECT customer_id, monthname(txn_date) AS month,
COUNT(*) FILTER (WHERE txn_type = 'deposit') AS dep, COUNT(*) FILTER (WHERE txn_type IN ('purchase', 'withdrawal')) AS sp
FROM account_txns GROUP BY 1, 2)
SELECT month, COUNT(*) AS customers FROM g WHERE dep > 1 AND sp >= 1 GROUP BY month
