WITH dr AS (SELECT * FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null')), c AS (SELECT o.order_id, COUNT(o.pizza_id) AS n FROM pizza_orders o JOIN dr ON o.order_id = dr.order_id GROUP BY 1)
SELECT MAX(n) AS max_pizzas FROM c
