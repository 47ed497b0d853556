WITH baskets AS (
  SELECT bit_or(CAST(1 AS BIGINT) << product_id) AS items FROM diner_sales SEMI JOIN diner_menu USING (product_id) GROUP BY customer_id, order_date
), kinds AS (SELECT items, count(*) AS n FROM baskets GROUP BY items),
total AS (SELECT count(*) AS all_baskets FROM baskets),
sets AS (SELECT range AS s, sum(n) AS baskets FROM range(1, 8192) JOIN kinds ON items & range = range GROUP BY range),
rules AS (
  SELECT s, baskets, product_id, s - (1 << product_id) AS rest FROM sets, diner_menu, total
  WHERE s & (1 << product_id) > 0 AND bit_count(s) > 1 AND baskets * 1000 >= all_baskets
)
SELECT (SELECT string_agg(CAST(m.product_id AS VARCHAR), ', ' ORDER BY m.product_id) FROM diner_menu m WHERE rest & (1 << m.product_id) > 0) AS if_products,
  r.product_id AS then_product, CAST(r.baskets AS BIGINT) AS baskets, r.baskets / i.baskets AS confidence, (r.baskets / i.baskets) / (t.baskets / all_baskets) AS lift
FROM rules r JOIN sets i ON i.s = rest JOIN sets t ON t.s = 1 << r.product_id, total
