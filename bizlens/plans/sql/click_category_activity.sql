WITH ep AS (SELECT e.*, p.page_name, p.product_category, p.product_id FROM web_events e LEFT JOIN page_hierarchy p ON e.page_id = p.page_id) SELECT product_category, COUNT(*) FILTER (WHERE event_type = 1) AS page_view,
COUNT(*) FILTER (WHERE event_type = 2) AS cart_adds FROM ep WHERE product_category IS NOT NULL GROUP BY 1
