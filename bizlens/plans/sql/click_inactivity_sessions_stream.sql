WITH e AS (SELECT DISTINCT * FROM web_events),
flagged AS (
  SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY cookie_id ORDER BY event_time) >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new FROM e
), numbered AS (SELECT *, sum(new) OVER (PARTITION BY cookie_id ORDER BY event_time) AS n FROM flagged)
SELECT cookie_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events, count_if(event_type = 3) AS purchases
FROM numbered GROUP BY cookie_id, n
