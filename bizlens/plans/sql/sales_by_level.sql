WITH sums AS (
  SELECT region, platform, customer_type, CAST(sum(transactions) AS BIGINT) AS transactions, CAST(sum(sales) AS BIGINT) AS sales
  FROM weekly_sales GROUP BY CUBE (region, platform, customer_type)
)
SELECT *, CAST((2 * CAST(sales AS HUGEINT) * 100 + transactions) // (2 * NULLIF(transactions, 0)) AS DOUBLE) / 100 AS avg_transaction FROM sums
