WITH dr AS (SELECT * FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null')) SELECT o.pizza_id, COUNT(*) AS pizzas_delivered FROM pizza_orders o JOIN dr ON o.order_id = dr.order_id GROUP BY o.pizza_id
