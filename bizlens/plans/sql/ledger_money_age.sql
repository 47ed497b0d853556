WITH flows AS (
  SELECT customer_id, txn_date AS day, txn_type = 'deposit' AS is_in, sum(coalesce(txn_amount, 0)) AS n FROM account_txns
  WHERE txn_type IN ('deposit', 'purchase', 'withdrawal') GROUP BY ALL HAVING n > 0
), lots AS (SELECT *, sum(n) OVER (PARTITION BY customer_id, is_in ORDER BY day) AS hi FROM flows),
met AS (
  SELECT o.customer_id, o.day AS out_day, i.day AS in_day, least(o.hi, i.hi) - greatest(o.hi - o.n, i.hi - i.n) AS units
  FROM lots o JOIN lots i ON o.customer_id = i.customer_id AND NOT o.is_in AND i.is_in AND i.hi - i.n < o.hi AND o.hi - o.n < i.hi AND i.day <= o.day
), aged AS (SELECT customer_id, date_trunc('month', out_day) AS month, sum(units) AS units, sum(units * (out_day - in_day)) AS days FROM met GROUP BY ALL)
SELECT customer_id, CAST(month AS DATE) AS month, taken_out, CAST(taken_out - coalesce(units, 0) AS BIGINT) AS overdrawn, days / units AS mean_age_days
FROM (SELECT customer_id, date_trunc('month', day) AS month, CAST(sum(n) AS BIGINT) AS taken_out FROM flows WHERE NOT is_in GROUP BY ALL) LEFT JOIN aged USING (customer_id, month)
