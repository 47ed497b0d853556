WITH f AS (SELECT customer_id, CAST(date_trunc('month', MIN(txn_date)) AS DATE) AS f FROM account_txns GROUP BY 1),
g AS (SELECT customer_id, CAST(unnest(generate_series(CAST(f AS TIMESTAMP), TIMESTAMP '2021-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
FROM f WHERE f <= DATE '2021-12-01'),
bal AS (SELECT g.customer_id, g.month, CAST(SUM(CASE WHEN txn_type = 'deposit' THEN COALESCE(txn_amount, 0) WHEN txn_type IN ('purchase', 'withdrawal') THEN -COALESCE(txn_amount, 0) ELSE 0 END) AS BIGINT) AS closing_balance
FROM g JOIN account_txns t ON t.customer_id = g.customer_id AND t.txn_date <= last_day(g.month) GROUP BY 1, 2),
p AS (SELECT *, LAG(closing_balance) OVER (PARTITION BY customer_id ORDER BY month) AS prev FROM bal),
m AS (SELECT month, COUNT(*) AS customers, COUNT(*) FILTER (WHERE (closing_balance - prev) * 100 > abs(prev) * 5) AS grown
FROM p WHERE prev IS NOT NULL GROUP BY month)
SELECT month, customers, grown, CAST(CAST(sign(grown) * sign(customers) * ((2 * abs(CAST(grown AS HUGEINT)) * 10000 + abs(customers)) // (2 * abs(NULLIF(customers, 0)))) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS pct FROM m
