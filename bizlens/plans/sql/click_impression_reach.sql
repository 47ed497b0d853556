WITH ep AS (SELECT e.*, p.page_name, p.product_category, p.product_id FROM web_events e LEFT JOIN page_hierarchy p ON e.page_id = p.page_id), camps(campaign_id, campaign_name, s, e) AS (VALUES
(1, 'Seed Sowing Week', TIMESTAMPTZ '2024-01-08 00:00:00+00', TIMESTAMPTZ '2024-02-11 23:59:59+00'),
(2, 'Tool Shed Days', TIMESTAMPTZ '2024-02-05 00:00:00+00', TIMESTAMPTZ '2024-02-18 23:59:59+00'),
(3, 'Pot Party', TIMESTAMPTZ '2024-03-04 00:00:00+00', TIMESTAMPTZ '2024-04-30 23:59:59+00')), u AS (SELECT DISTINCT cookie_id, user_id FROM web_users),
vs AS (SELECT u.user_id, ep.visit_id, MIN(ep.event_time) AS visit_start_time,
COUNT(*) FILTER (WHERE event_type = 1) AS page_views, COUNT(*) FILTER (WHERE event_type = 2) AS cart_adds,
COUNT(*) FILTER (WHERE event_type = 3) AS purchases, c.campaign_name,
COUNT(*) FILTER (WHERE event_type = 4) AS impression, COUNT(*) FILTER (WHERE event_type = 5) AS click,
string_agg(ep.page_name, ', ' ORDER BY ep.sequence_number, ep.page_name) FILTER (WHERE event_type = 2 AND ep.product_id IS NOT NULL) AS cart_products
FROM ep JOIN u ON ep.cookie_id = u.cookie_id LEFT JOIN camps c ON ep.event_time BETWEEN c.s AND c.e
GROUP BY u.user_id, ep.visit_id, c.campaign_name) SELECT COUNT(DISTINCT user_id) AS received_impressions FROM vs WHERE campaign_name IS NOT NULL AND impression > 0
