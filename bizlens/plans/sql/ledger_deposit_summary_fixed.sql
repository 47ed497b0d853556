WITH p AS (SELECT customer_id, COUNT(*) AS n, SUM(txn_amount) AS s, COUNT(txn_amount) AS c
FROM account_txns WHERE txn_type = 'deposit' GROUP BY 1)
SELECT CAST(CAST(sign(SUM(n)) * sign(COUNT(*)) * ((2 * abs(CAST(SUM(n) AS HUGEINT)) * 100 + abs(COUNT(*))) // (2 * abs(NULLIF(COUNT(*), 0)))) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS avg_deposits, CAST(round(AVG(CAST(s AS DOUBLE) / c), 2) AS DECIMAL(20,2)) AS avg_deposit_amount FROM p
