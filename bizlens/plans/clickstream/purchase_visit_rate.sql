-- Percent of visits with a purchase.
WITH ev AS (SELECT DISTINCT ON (visit_id, sequence_number) * FROM web_events)
SELECT count(DISTINCT visit_id) AS visits, count(DISTINCT visit_id) FILTER (WHERE event_type = 3) AS purchase_visits,
  100.0 * count(DISTINCT visit_id) FILTER (WHERE event_type = 3) / count(DISTINCT visit_id) AS pct FROM ev
