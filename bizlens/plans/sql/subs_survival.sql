WITH held AS (
  SELECT customer_id, start_date, max(plan_id) AS plan_id FROM plan_changes WHERE start_date <= DATE '2022-12-31' GROUP BY ALL
), begun AS (SELECT customer_id, min(start_date) AS b FROM held WHERE plan_id IN (1, 2, 3) GROUP BY 1),
stays AS (
  SELECT b, (SELECT min(start_date) FROM held h WHERE h.customer_id = begun.customer_id AND plan_id = 4 AND start_date > b) AS e FROM begun
), lengths AS (SELECT CAST(coalesce(e, DATE '2022-12-31') - b AS INTEGER) AS days, e IS NOT NULL AS ended FROM stays),
ends AS (
  SELECT days, (SELECT count(*) FROM lengths x WHERE x.days >= l.days) AS at_risk, count(*) AS churned FROM lengths l WHERE ended GROUP BY days
)
SELECT *, product(1 - churned / at_risk) OVER (ORDER BY days) AS survival FROM ends
