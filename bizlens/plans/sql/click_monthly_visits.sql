SELECT monthname(event_time AT TIME ZONE 'UTC') AS month, COUNT(DISTINCT visit_id) AS visits FROM web_events GROUP BY 1
