SELECT event_type, COUNT(*) AS count FROM web_events GROUP BY 1
