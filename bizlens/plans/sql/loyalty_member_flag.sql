WITH mp AS (SELECT s.customer_id, s.order_date, s.product_id, m.product_name, m.price FROM diner_sales s JOIN diner_menu m ON s.product_id = m.product_id), mem AS (SELECT DISTINCT customer_id, join_date FROM diner_members), flag AS (SELECT mp.customer_id, mp.order_date, mp.product_name, mp.price,
CASE WHEN mem.join_date IS NOT NULL AND mp.order_date >= mem.join_date THEN 'Y' ELSE 'N' END AS member
FROM mp LEFT JOIN mem ON mp.customer_id = mem.customer_id) SELECT * FROM flag
