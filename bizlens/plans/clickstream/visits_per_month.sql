-- Distinct visits with an event per calendar month.
SELECT date_trunc('month', event_time)::DATE AS month_start, count(DISTINCT visit_id) AS visits FROM web_events GROUP BY 1
