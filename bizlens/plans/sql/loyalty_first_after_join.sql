WITH mp AS (SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id), mem AS (SELECT DISTINCT customer_id, join_date FROM diner_members),
j AS (SELECT mp.customer_id, mp.order_date, mp.product_name FROM mp JOIN mem ON mp.customer_id = mem.customer_id WHERE mp.order_date > mem.join_date),
f AS (SELECT customer_id, MIN(order_date) AS d FROM j GROUP BY customer_id)
SELECT j.customer_id, j.order_date, j.product_name FROM j JOIN f ON j.customer_id = f.customer_id AND j.order_date = f.d
