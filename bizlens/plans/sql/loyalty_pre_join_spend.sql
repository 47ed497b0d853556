WITH mp AS (SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id), mem AS (SELECT DISTINCT customer_id, join_date FROM diner_members)
SELECT mp.customer_id, COUNT(*) AS total_items, CAST(SUM(price) AS BIGINT) AS total_spent
FROM mp JOIN mem ON mp.customer_id = mem.customer_id WHERE mp.order_date < mem.join_date GROUP BY mp.customer_id
