SELECT p.page_name, COUNT(*) AS views FROM web_events e JOIN page_hierarchy p ON e.page_id = p.page_id
WHERE e.event_type = 1 GROUP BY p.page_name ORDER BY views DESC, page_name LIMIT 3
