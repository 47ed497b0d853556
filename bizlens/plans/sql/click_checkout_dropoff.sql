WITH ep AS (SELECT e.*, p.page_name, p.product_category, p.product_id FROM web_events e LEFT JOIN page_hierarchy p ON e.page_id = p.page_id), a AS (SELECT COUNT(*) FILTER (WHERE event_type = 1 AND page_name = 'Checkout') AS c,
COUNT(*) FILTER (WHERE event_type = 3) AS p FROM ep)
SELECT CAST(CAST(CAST(sign(c) * sign(p) * ((2 * abs(CAST(c AS HUGEINT)) * 10000 + abs(p)) // (2 * abs(NULLIF(p, 0)))) AS DOUBLE) / 100 AS DECIMAL(20,2)) - 100 AS DECIMAL(20,2)) AS percent FROM a
