WITH steps AS (
  SELECT DISTINCT visit_id, sequence_number AS n, event_type AS kind, product_id, page_name
  FROM web_events LEFT JOIN page_hierarchy USING (page_id)
), product AS (
  SELECT DISTINCT visit_id, n FROM steps WHERE kind = 1 AND product_id IS NOT NULL
), cart AS (
  SELECT DISTINCT s.visit_id, s.n FROM steps s JOIN product p ON s.visit_id = p.visit_id AND s.n > p.n WHERE kind = 2
), checkout AS (
  SELECT DISTINCT s.visit_id, s.n FROM steps s JOIN cart p ON s.visit_id = p.visit_id AND s.n > p.n WHERE kind = 1 AND page_name = 'Checkout'
), purchase AS (
  SELECT DISTINCT s.visit_id, s.n FROM steps s JOIN checkout p ON s.visit_id = p.visit_id AND s.n > p.n WHERE kind = 3
), reached AS (
  SELECT 1 AS stage, count(DISTINCT visit_id) AS visits FROM steps
  UNION ALL SELECT 2, count(DISTINCT visit_id) FROM product
  UNION ALL SELECT 3, count(DISTINCT visit_id) FROM cart
  UNION ALL SELECT 4, count(DISTINCT visit_id) FROM checkout
  UNION ALL SELECT 5, count(DISTINCT visit_id) FROM purchase
)
SELECT stage, visits,
  round(CAST(100 * (lag(visits) OVER (ORDER BY stage) - visits) AS DOUBLE) / nullif(lag(visits) OVER (ORDER BY stage), 0), 2) AS fallout_pct
FROM reached
