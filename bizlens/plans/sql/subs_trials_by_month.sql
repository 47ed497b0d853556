SELECT CAST(month(start_date) AS INTEGER) AS month, monthname(start_date) AS month_name, COUNT(*) AS count
FROM (SELECT DISTINCT * FROM plan_changes WHERE plan_id = 0) GROUP BY 1, 2
