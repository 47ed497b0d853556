WITH mp AS (SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id), f AS (SELECT customer_id, MIN(order_date) AS d FROM mp GROUP BY customer_id)
SELECT DISTINCT mp.customer_id, mp.product_name FROM mp JOIN f ON mp.customer_id = f.customer_id AND mp.order_date = f.d
