-- How often each page is followed by every other within a visit; a NULL page is the exit.
WITH views AS (
  SELECT DISTINCT visit_id, sequence_number, page_id FROM web_events WHERE event_type = 1 AND page_id IS NOT NULL
), steps AS (
  SELECT page_id AS from_page_id, lead(page_id) OVER (PARTITION BY visit_id ORDER BY sequence_number) AS to_page_id FROM views
), names AS (SELECT page_id, min(page_name) AS page_name FROM page_hierarchy GROUP BY page_id)
SELECT s.from_page_id, f.page_name AS from_page_name, s.to_page_id, t.page_name AS to_page_name, s.transitions,
       100.0::DOUBLE * s.transitions / sum(s.transitions) OVER (PARTITION BY s.from_page_id) AS pct
FROM (SELECT from_page_id, to_page_id, count(*) AS transitions FROM steps GROUP BY 1, 2) s
LEFT JOIN names f ON f.page_id = s.from_page_id LEFT JOIN names t ON t.page_id = s.to_page_id
