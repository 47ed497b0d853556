SELECT customer_id, COUNT(*) AS pizzas_ordered FROM pizza_orders WHERE pizza_id IN (1, 2) GROUP BY customer_id
