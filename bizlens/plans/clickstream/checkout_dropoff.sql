-- Percent of checkout-viewing visits without a purchase.
WITH ev AS (SELECT DISTINCT ON (visit_id, sequence_number) * FROM web_events),
flags AS (
  SELECT visit_id,
         bool_or(event_type = 1 AND page_id IN (SELECT page_id FROM page_hierarchy WHERE lower(page_name) = 'checkout')) AS checkout,
         bool_or(event_type = 3) AS purchased
  FROM ev GROUP BY visit_id
)
SELECT count(*) FILTER (WHERE checkout) AS checkout_visits,
       count(*) FILTER (WHERE checkout AND NOT purchased) AS dropped_visits,
       100.0 * count(*) FILTER (WHERE checkout AND NOT purchased) / count(*) FILTER (WHERE checkout) AS pct
FROM flags
