SELECT COUNT(DISTINCT order_id) AS unique_customer_ordered FROM pizza_orders
