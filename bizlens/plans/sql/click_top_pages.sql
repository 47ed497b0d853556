WITH ep AS (SELECT e.*, p.page_name, p.product_category, p.product_id FROM web_events e LEFT JOIN page_hierarchy p ON e.page_id = p.page_id) SELECT page_name, COUNT(DISTINCT visit_id) AS views FROM ep GROUP BY page_name
ORDER BY views DESC, page_name ASC NULLS LAST LIMIT 3
