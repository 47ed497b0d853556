WITH x AS (SELECT TRY_CAST(trim(unnest(regexp_split_to_array(extras, ',\s*'))) AS INTEGER) AS topping_id
FROM pizza_orders WHERE extras IS NOT NULL AND extras NOT IN ('', 'null'))
SELECT topping_id, COUNT(*) AS topping_count FROM x WHERE topping_id IS NOT NULL GROUP BY topping_id ORDER BY topping_count DESC, topping_id LIMIT 1
