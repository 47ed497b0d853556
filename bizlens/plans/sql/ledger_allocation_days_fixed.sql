WITH o AS (SELECT *, CASE WHEN LAG(node_id) OVER w = node_id THEN 0 ELSE 1 END AS nw
FROM node_allocations WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, end_date)),
g AS (SELECT *, SUM(nw) OVER (PARTITION BY customer_id ORDER BY start_date, end_date ROWS UNBOUNDED PRECEDING) AS run FROM o),
st AS (SELECT customer_id, run, MIN(start_date) AS s, MAX(end_date) AS e FROM g GROUP BY 1, 2)
SELECT CAST(CAST(sign(SUM(date_diff('day', s, e))) * sign(COUNT(*)) * ((2 * abs(CAST(SUM(date_diff('day', s, e)) AS HUGEINT)) * 10 + abs(COUNT(*))) // (2 * abs(NULLIF(COUNT(*), 0)))) AS DOUBLE) / 10 AS DECIMAL(20,1)) AS avg_days FROM st WHERE year(e) <> 9999
