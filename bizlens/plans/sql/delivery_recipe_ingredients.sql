WITH listed AS (
  SELECT pizza_id, CAST(unnest(string_split(toppings, ', ')) AS BIGINT) AS topping_id, unnest(range(len(string_split(toppings, ', ')))) AS place FROM pizza_recipes
), named AS (
  SELECT pizza_id, string_agg(coalesce(topping_name, CAST(topping_id AS VARCHAR)), ', ' ORDER BY place) AS toppings
  FROM listed LEFT JOIN pizza_toppings USING (topping_id) GROUP BY pizza_id
)
SELECT pizza_id, pizza_name, toppings, (SELECT count(*) FROM pizza_orders o WHERE o.pizza_id = n.pizza_id) AS lines_ordered
FROM pizza_names n LEFT JOIN named USING (pizza_id)
