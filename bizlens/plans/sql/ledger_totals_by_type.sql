SELECT txn_type, COUNT(*) AS count, CAST(SUM(txn_amount) AS BIGINT) AS total_amount FROM account_txns GROUP BY txn_type
