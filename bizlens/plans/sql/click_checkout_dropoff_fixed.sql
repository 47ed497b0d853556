WITH ep AS (SELECT e.*, p.page_name, p.product_category, p.product_id FROM web_events e LEFT JOIN page_hierarchy p ON e.page_id = p.page_id), v AS (SELECT visit_id, bool_or(event_type = 1 AND page_name = 'Checkout') AS c,
bool_or(event_type = 3) AS p FROM ep GROUP BY visit_id)
SELECT CAST(CAST(sign(COUNT(*) FILTER (WHERE c AND NOT p)) * sign(COUNT(*) FILTER (WHERE c)) * ((2 * abs(CAST(COUNT(*) FILTER (WHERE c AND NOT p) AS HUGEINT)) * 10000 + abs(COUNT(*) FILTER (WHERE c))) // (2 * abs(NULLIF(COUNT(*) FILTER (WHERE c), 0)))) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS percent FROM v
