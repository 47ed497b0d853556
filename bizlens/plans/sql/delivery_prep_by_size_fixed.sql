WITH dr AS (SELECT * FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null')), sz AS (SELECT order_id, COUNT(*) AS number_of_pizzas, MIN(order_time) AS ot FROM pizza_orders GROUP BY 1),
l AS (SELECT sz.number_of_pizzas, CAST(floor(date_diff('second', sz.ot, try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S')) / 60.0) AS BIGINT) AS lag FROM sz JOIN dr ON sz.order_id = dr.order_id)
SELECT number_of_pizzas, CAST(CAST(sign(SUM(lag)) * sign(COUNT(lag)) * ((2 * abs(CAST(SUM(lag) AS HUGEINT)) * 10 + abs(COUNT(lag))) // (2 * abs(NULLIF(COUNT(lag), 0)))) AS DOUBLE) / 10 AS DECIMAL(20,1)) AS avg_minutes FROM l GROUP BY 1
