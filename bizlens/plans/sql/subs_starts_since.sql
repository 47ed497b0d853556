WITH dl AS (SELECT DISTINCT * FROM plan_changes) SELECT plan_id, COUNT(*) AS count FROM dl WHERE start_date >= DATE '2021-01-01' GROUP BY plan_id
