SELECT COUNT(DISTINCT customer_id) AS customer_count FROM plan_changes WHERE plan_id = 3 AND start_date <= DATE '2020-12-31'
