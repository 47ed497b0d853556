WITH ep AS (SELECT e.*, p.page_name, p.product_category, p.product_id FROM web_events e LEFT JOIN page_hierarchy p ON e.page_id = p.page_id), pv AS (SELECT DISTINCT visit_id FROM web_events WHERE event_type = 3), pairs AS (SELECT visit_id, product_category, COUNT(*) FILTER (WHERE event_type = 1) AS v,
COUNT(*) FILTER (WHERE event_type = 2) AS a FROM ep WHERE product_category IS NOT NULL GROUP BY 1, 2),
f AS (SELECT product_category, CAST(SUM(v) AS BIGINT) AS viewed, CAST(SUM(a) AS BIGINT) AS added_to_cart, CAST(COALESCE(SUM(a) FILTER (WHERE pv.visit_id IS NULL), 0) AS BIGINT) AS abandoned, CAST(COALESCE(SUM(a) FILTER (WHERE pv.visit_id IS NOT NULL), 0) AS BIGINT) AS purchases
FROM pairs LEFT JOIN pv ON pairs.visit_id = pv.visit_id GROUP BY product_category) SELECT product_category, viewed, added_to_cart, abandoned, purchases FROM f
