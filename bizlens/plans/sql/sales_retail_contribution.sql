WITH cw AS (SELECT d AS week_date, CAST(weekofyear(d) AS INTEGER) AS week_number, CAST(month(d) AS INTEGER) AS month_number,
CAST(year(d) AS INTEGER) AS year_number, region, platform, segment, customer_type,
CASE right(segment, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged' WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
transactions, sales,
CASE left(segment, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'Unknown' END AS demographic,
CAST(CAST(sign(sales) * sign(transactions) * ((2 * abs(CAST(sales AS HUGEINT)) * 100 + abs(transactions)) // (2 * abs(NULLIF(transactions, 0)))) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS avg_transaction
FROM (SELECT *, CAST(try_strptime(week_date, '%d/%m/%y') AS DATE) AS d FROM weekly_sales)), tot AS (SELECT SUM(sales) AS t FROM cw),
g AS (SELECT age_band, demographic, CAST(SUM(sales) AS BIGINT) AS retail_sales FROM cw WHERE platform = 'Retail' GROUP BY 1, 2)
SELECT age_band, demographic, retail_sales, CAST(CAST(sign(retail_sales) * sign(t) * ((2 * abs(CAST(retail_sales AS HUGEINT)) * 10000 + abs(t)) // (2 * abs(NULLIF(t, 0)))) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS pct FROM g, tot
