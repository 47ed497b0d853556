WITH ev AS (SELECT DISTINCT * FROM web_events),
ep AS (SELECT e.*, p.page_name, p.product_id FROM ev e LEFT JOIN page_hierarchy p ON e.page_id = p.page_id), camps(campaign_id, campaign_name, s, e) AS (VALUES
(1, 'Seed Sowing Week', TIMESTAMPTZ '2024-01-08 00:00:00+00', TIMESTAMPTZ '2024-02-11 23:59:59+00'),
(2, 'Tool Shed Days', TIMESTAMPTZ '2024-02-05 00:00:00+00', TIMESTAMPTZ '2024-02-18 23:59:59+00'),
(3, 'Pot Party', TIMESTAMPTZ '2024-03-04 00:00:00+00', TIMESTAMPTZ '2024-04-30 23:59:59+00')), u AS (SELECT DISTINCT cookie_id, user_id FROM web_users),
v AS (SELECT u.user_id, ep.visit_id, MIN(ep.event_time) AS visit_start_time,
COUNT(*) FILTER (WHERE event_type = 1) AS page_views, COUNT(*) FILTER (WHERE event_type = 2) AS cart_adds,
CAST(CASE WHEN COUNT(*) FILTER (WHERE event_type = 3) > 0 THEN 1 ELSE 0 END AS INTEGER) AS purchase,
COUNT(*) FILTER (WHERE event_type = 4) AS impression, COUNT(*) FILTER (WHERE event_type = 5) AS click,
string_agg(ep.page_name, ', ' ORDER BY ep.sequence_number, ep.page_name) FILTER (WHERE event_type = 2 AND ep.product_id IS NOT NULL) AS cart_products
FROM ep JOIN u ON ep.cookie_id = u.cookie_id GROUP BY u.user_id, ep.visit_id),
vsf AS (SELECT user_id, visit_id, visit_start_time, page_views, cart_adds, purchase,
(SELECT c.campaign_name FROM camps c WHERE v.visit_start_time BETWEEN c.s AND c.e ORDER BY c.campaign_id LIMIT 1) AS campaign_name,
impression, click, cart_products FROM v), x AS (SELECT *, bool_or(impression > 0) OVER (PARTITION BY user_id, campaign_name) AS exposed
FROM vsf WHERE campaign_name IS NOT NULL)
SELECT campaign_name, exposed, COUNT(DISTINCT user_id) AS users, COUNT(*) AS visits,
CAST(CAST(sign(SUM(page_views)) * sign(COUNT(*)) * ((2 * abs(CAST(SUM(page_views) AS HUGEINT)) * 100 + abs(COUNT(*))) // (2 * abs(NULLIF(COUNT(*), 0)))) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS avg_page_views, CAST(CAST(sign(SUM(cart_adds)) * sign(COUNT(*)) * ((2 * abs(CAST(SUM(cart_adds) AS HUGEINT)) * 100 + abs(COUNT(*))) // (2 * abs(NULLIF(COUNT(*), 0)))) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS avg_cart_adds,
CAST(CAST(sign(SUM(purchase)) * sign(COUNT(*)) * ((2 * abs(CAST(SUM(purchase) AS HUGEINT)) * 10000 + abs(COUNT(*))) // (2 * abs(NULLIF(COUNT(*), 0)))) AS DOUBLE) / 100 AS DECIMAL(20,2)) AS purchase_rate_pct FROM x GROUP BY campaign_name, exposed
