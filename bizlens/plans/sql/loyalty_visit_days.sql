SELECT customer_id, COUNT(DISTINCT order_date) AS days_visited FROM diner_sales GROUP BY customer_id
