SELECT CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS month, COUNT(DISTINCT visit_id) AS visits FROM web_events GROUP BY 1
