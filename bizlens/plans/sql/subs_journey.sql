WITH ids AS (SELECT DISTINCT customer_id FROM plan_changes ORDER BY customer_id LIMIT 3)
SELECT DISTINCT customer_id, plan_id, start_date FROM plan_changes WHERE customer_id IN (SELECT customer_id FROM ids)
