WITH lines AS (
  SELECT row_number() OVER () AS line, pizza_id, exclusions, extras FROM pizza_orders JOIN runner_orders USING (order_id)
  WHERE coalesce(cancellation, '') IN ('', 'null')
), recipe AS (
  SELECT line, CAST(unnest(string_split(toppings, ', ')) AS INTEGER) AS topping_id FROM lines JOIN pizza_recipes USING (pizza_id)
), excluded AS (
  SELECT line, TRY_CAST(unnest(string_split(exclusions, ', ')) AS INTEGER) AS topping_id FROM lines
), extra AS (
  SELECT line, TRY_CAST(unnest(string_split(extras, ', ')) AS INTEGER) AS topping_id FROM lines
), used AS (
  SELECT topping_id FROM recipe ANTI JOIN excluded USING (line, topping_id)
  UNION ALL SELECT topping_id FROM extra WHERE topping_id IS NOT NULL
)
SELECT topping_id, topping_name, count(*) AS quantity FROM used LEFT JOIN pizza_toppings USING (topping_id) GROUP BY ALL
