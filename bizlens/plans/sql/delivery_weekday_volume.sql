SELECT strftime(order_time, '%a') AS day, COUNT(*) AS pizzas FROM pizza_orders GROUP BY 1
