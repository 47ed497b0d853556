WITH cw AS (SELECT d AS week_date, CAST(weekofyear(d) AS INTEGER) AS week_number, CAST(month(d) AS INTEGER) AS month_number,
CAST(year(d) AS INTEGER) AS year_number, region, platform, segment, customer_type,
CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged' WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
transactions, sales,
CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'Unknown' END AS demographic,
CAST(CAST(sign(sales) * sign(transactions) * ((2 * abs(CAST(sales AS HUGEINT)) * 100 + abs(transactions)) // (2 * abs(NULLIF(transactions, 0)))) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS avg_transaction
FROM (SELECT *, CAST(try_strptime(week_date, '%d/%m/%y') AS DATE) AS d FROM weekly_sales)) SELECT year_number, platform,
CAST(CAST(sign(SUM(CAST(avg_transaction * 100 AS BIGINT))) * sign(COUNT(avg_transaction) * 100) * ((2 * abs(CAST(SUM(CAST(avg_transaction * 100 AS BIGINT)) AS HUGEINT)) * 1 + abs(COUNT(avg_transaction) * 100)) // (2 * abs(NULLIF(COUNT(avg_transaction) * 100, 0)))) AS DOUBLE) / 1 AS DECIMAL(20,0)) AS avg_transaction_by_row,
CAST(SUM(sales)::HUGEINT // NULLIF(SUM(transactions), 0) AS BIGINT) AS avg_transaction_by_group FROM cw GROUP BY 1, 2
