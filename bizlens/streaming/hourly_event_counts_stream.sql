-- Events per hour and event type, repeated (visit_id, sequence_number) rows counted once.
SELECT date_trunc('hour', event_time) AS hour_start, event_type, count(*) AS events
FROM (SELECT DISTINCT ON (visit_id, sequence_number) * FROM web_events)
GROUP BY 1, 2
