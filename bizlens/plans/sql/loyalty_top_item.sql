WITH mp AS (SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id) SELECT product_name, COUNT(*) AS purchased FROM mp
GROUP BY product_id, product_name ORDER BY purchased DESC, product_id LIMIT 1
