SELECT COUNT(*) AS deposits, CAST(CAST(sign(SUM(txn_amount)) * sign(COUNT(txn_amount)) * ((2 * abs(CAST(SUM(txn_amount) AS HUGEINT)) * 100 + abs(COUNT(txn_amount))) // (2 * abs(NULLIF(COUNT(txn_amount), 0)))) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS avg_deposit_amount
FROM account_txns WHERE txn_type = 'deposit'
