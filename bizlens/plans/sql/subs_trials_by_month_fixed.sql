SELECT CAST(date_trunc('month', start_date) AS DATE) AS month, COUNT(*) AS count
FROM (SELECT DISTINCT * FROM plan_changes WHERE plan_id = 0) GROUP BY 1
