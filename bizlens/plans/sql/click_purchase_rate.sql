SELECT CAST(CAST(sign(COUNT(DISTINCT visit_id) FILTER (WHERE event_type = 3)) * sign(COUNT(DISTINCT visit_id)) * ((2 * abs(CAST(COUNT(DISTINCT visit_id) FILTER (WHERE event_type = 3) AS HUGEINT)) * 10000 + abs(COUNT(DISTINCT visit_id))) // (2 * abs(NULLIF(COUNT(DISTINCT visit_id), 0)))) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS percent FROM web_events
