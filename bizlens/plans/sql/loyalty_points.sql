WITH mp AS (SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id) SELECT customer_id,
CAST(SUM(CASE WHEN product_id = 1 THEN price * 20 ELSE price * 10 END) AS BIGINT) AS total_points FROM mp GROUP BY customer_id
