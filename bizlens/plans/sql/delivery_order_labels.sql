WITH lines AS (SELECT row_number() OVER () AS line, * FROM pizza_orders),
modifiers AS (
  SELECT line, ' - Exclude ' AS word, TRY_CAST(unnest(string_split(exclusions, ', ')) AS INTEGER) AS id, unnest(range(len(string_split(exclusions, ', ')))) AS place FROM lines
  UNION ALL
  SELECT line, ' - Extra ', TRY_CAST(unnest(string_split(extras, ', ')) AS INTEGER), unnest(range(len(string_split(extras, ', ')))) FROM lines
), texts AS (
  SELECT line, word, word || string_agg(coalesce(topping_name, CAST(id AS VARCHAR)), ', ' ORDER BY place) AS part
  FROM modifiers LEFT JOIN pizza_toppings ON id = topping_id WHERE id IS NOT NULL GROUP BY line, word
), joined AS (SELECT line, string_agg(part, '' ORDER BY word) AS parts FROM texts GROUP BY line)
SELECT order_id, customer_id, l.pizza_id, exclusions, extras, coalesce(pizza_name, 'Unknown pizza') || coalesce(parts, '') AS order_item
FROM lines l LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id LEFT JOIN joined USING (line)
