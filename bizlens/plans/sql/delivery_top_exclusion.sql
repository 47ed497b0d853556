WITH x AS (SELECT TRY_CAST(trim(unnest(regexp_split_to_array(exclusions, ',\s*'))) AS INTEGER) AS topping_id
FROM pizza_orders WHERE exclusions IS NOT NULL AND exclusions NOT IN ('', 'null'))
SELECT topping_id, COUNT(*) AS exclusion_count FROM x WHERE topping_id IS NOT NULL GROUP BY topping_id ORDER BY exclusion_count DESC, topping_id LIMIT 1
