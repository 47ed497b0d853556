WITH ep AS (SELECT e.*, p.page_name, p.product_category, p.product_id FROM web_events e LEFT JOIN page_hierarchy p ON e.page_id = p.page_id) SELECT product_id, page_name, product_category, COUNT(*) AS purchases FROM ep
WHERE product_id IS NOT NULL AND event_type BETWEEN 1 AND 5 GROUP BY 1, 2, 3 ORDER BY purchases DESC, product_id LIMIT 3
