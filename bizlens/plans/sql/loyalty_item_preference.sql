WITH mp AS (SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id), c AS (SELECT customer_id, product_id, product_name, COUNT(*) AS n FROM mp GROUP BY ALL),
r AS (SELECT *, MIN(n) OVER (PARTITION BY customer_id) AS best FROM c)
SELECT customer_id, product_name, n AS order_count FROM r WHERE n = best
