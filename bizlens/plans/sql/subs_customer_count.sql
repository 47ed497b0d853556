SELECT COUNT(DISTINCT customer_id) AS customer_count FROM plan_changes
