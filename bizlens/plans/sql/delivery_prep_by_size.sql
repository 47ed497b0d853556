WITH dr AS (SELECT * FROM runner_orders WHERE cancellation IS NULL OR cancellation IN ('', 'null')), sz AS (SELECT order_id, order_time, COUNT(*) AS number_of_pizzas FROM pizza_orders GROUP BY 1, 2),
l AS (SELECT sz.number_of_pizzas, date_diff('second', sz.order_time, try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S')) AS secs FROM sz JOIN dr ON sz.order_id = dr.order_id),
m AS (SELECT number_of_pizzas, sign(secs) * ((abs(secs) // 60) % 60) AS m FROM l)
SELECT number_of_pizzas, CAST(CAST(sign(SUM(m)) * sign(COUNT(m)) * ((2 * abs(CAST(SUM(m) AS HUGEINT)) * 10 + abs(COUNT(m))) // (2 * abs(NULLIF(COUNT(m), 0)))) AS DOUBLE) / 10 AS DECIMAL(20,1)) AS avg_minutes FROM m GROUP BY number_of_pizzas
