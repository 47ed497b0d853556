SELECT COUNT(*) AS pizzas_ordered FROM pizza_orders
