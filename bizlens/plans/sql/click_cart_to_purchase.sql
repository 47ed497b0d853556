WITH ep AS (SELECT e.*, p.page_name, p.product_category, p.product_id FROM web_events e LEFT JOIN page_hierarchy p ON e.page_id = p.page_id), pv AS (SELECT DISTINCT visit_id FROM web_events WHERE event_type = 3), pairs AS (SELECT visit_id, product_id, COUNT(*) FILTER (WHERE event_type = 1) AS v,
COUNT(*) FILTER (WHERE event_type = 2) AS a FROM ep WHERE product_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT product_id, CAST(SUM(v) AS BIGINT) AS viewed, CAST(SUM(a) AS BIGINT) AS added_to_cart, COUNT(*) FILTER (WHERE a = 1 AND pv.visit_id IS NULL) AS abandoned, COUNT(*) FILTER (WHERE a = 1 AND pv.visit_id IS NOT NULL) AS purchases
FROM pairs LEFT JOIN pv ON pairs.visit_id = pv.visit_id GROUP BY product_id), pf AS (SELECT p.page_name AS product_name, f.* FROM f JOIN page_hierarchy p ON p.product_id = f.product_id) SELECT CAST(round(AVG(100.0 * purchases / added_to_cart), 2) AS DECIMAL(20,2)) AS avg_cart_to_purchase FROM pf WHERE added_to_cart > 0
