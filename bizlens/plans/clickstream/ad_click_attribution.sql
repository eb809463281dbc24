-- Purchases by the campaign of the visitor's latest ad click at or before them.
WITH visits AS (
  SELECT e.visit_id, min(e.event_time) AS visit_start, min(e.event_time) FILTER (WHERE e.event_type = 3) AS bought_at,
         coalesce('user ' || min(u.user_id), 'cookie ' || min(e.cookie_id)) AS visitor
  FROM web_events e LEFT JOIN (SELECT DISTINCT user_id, cookie_id FROM web_users) u USING (cookie_id)
  GROUP BY e.visit_id
), clicks AS (
  SELECT DISTINCT v.visitor, e.event_time AS clicked_at, v.visit_start, v.visit_id,
         (SELECT c.campaign_name FROM campaign_identifier c WHERE v.visit_start BETWEEN c.start_date AND c.end_date
          ORDER BY c.start_date DESC, c.campaign_name LIMIT 1) AS campaign_name
  FROM web_events e JOIN visits v USING (visit_id) WHERE e.event_type = 5
), ranked AS (
  SELECT b.visit_id, b.bought_at, c.clicked_at, c.campaign_name,
         row_number() OVER (PARTITION BY b.visit_id ORDER BY c.clicked_at DESC NULLS LAST, c.visit_start DESC, c.visit_id DESC) AS place
  FROM visits b LEFT JOIN clicks c ON c.visitor = b.visitor AND c.clicked_at <= b.bought_at
  WHERE b.bought_at IS NOT NULL
)
SELECT clicked_at IS NOT NULL AS clicked, campaign_name, count(*) AS purchases,
       100.0 * count(*) / sum(count(*)) OVER () AS pct, avg(epoch_us(bought_at) - epoch_us(clicked_at)) / 3.6e9 AS avg_hours
FROM ranked WHERE place = 1 GROUP BY 1, 2
