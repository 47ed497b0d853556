WITH dl AS (SELECT DISTINCT * FROM plan_changes) SELECT COUNT(*) FILTER (WHERE plan_id = 4) AS churn_count,
CAST(100 * COUNT(*) FILTER (WHERE plan_id = 4) AS DOUBLE) / COUNT(DISTINCT customer_id) AS churn_pct FROM dl
