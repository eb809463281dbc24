-- Purchase rate per campaign and ad-exposure cohort.
WITH ev AS (SELECT DISTINCT ON (visit_id, sequence_number) * FROM web_events),
per_visit AS (
  SELECT e.visit_id, min(e.cookie_id) AS cookie_id, min(e.event_time) AS visit_start,
         count(*) FILTER (WHERE e.event_type = 1) AS page_views,
         count(*) FILTER (WHERE e.event_type = 2) AS cart_adds,
         bool_or(e.event_type = 3) AS purchase,
         count(*) FILTER (WHERE e.event_type = 4) AS impressions,
         count(*) FILTER (WHERE e.event_type = 5) AS clicks,
         string_agg(h.page_name, ', ' ORDER BY e.sequence_number) FILTER (WHERE e.event_type = 2 AND h.product_id IS NOT NULL) AS cart_products
  FROM ev e LEFT JOIN page_hierarchy h USING (page_id)
  GROUP BY e.visit_id
),
camp AS (
  SELECT v.visit_id, c.campaign_name,
         row_number() OVER (PARTITION BY v.visit_id ORDER BY c.start_date DESC, c.campaign_name) AS rn
  FROM per_visit v JOIN campaign_identifier c ON v.visit_start BETWEEN c.start_date AND c.end_date
),
visits AS (
  SELECT v.visit_id, u.user_id, v.cookie_id, v.visit_start, v.page_views, v.cart_adds, v.purchase,
         c.campaign_name, v.impressions, v.clicks, v.cart_products
  FROM per_visit v
  LEFT JOIN (SELECT DISTINCT user_id, cookie_id FROM web_users) u USING (cookie_id)
  LEFT JOIN (SELECT visit_id, campaign_name FROM camp WHERE rn = 1) c USING (visit_id)
)
SELECT campaign_name,
  CASE WHEN clicks > 0 THEN 'clicked' WHEN impressions > 0 THEN 'impression_only' ELSE 'unexposed' END AS cohort,
  count(*) AS visits, count(*) FILTER (WHERE purchase) AS purchase_visits,
  count(*) FILTER (WHERE purchase) / count(*) AS purchase_rate
FROM visits GROUP BY 1, 2
