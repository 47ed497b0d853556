SELECT CAST(hour(order_time) AS INTEGER) AS hour, COUNT(*) AS pizzas FROM pizza_orders GROUP BY 1
