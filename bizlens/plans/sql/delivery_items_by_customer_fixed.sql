SELECT customer_id, pizza_id, COUNT(*) AS pizzas_ordered FROM pizza_orders WHERE pizza_id IS NOT NULL GROUP BY 1, 2
