-- Pages dense-ranked by page views, top three with ties.
WITH ev AS (SELECT DISTINCT ON (visit_id, sequence_number) * FROM web_events),
views AS (
  SELECT page_id, count(*) AS views, dense_rank() OVER (ORDER BY count(*) DESC)::INTEGER AS rank
  FROM ev WHERE event_type = 1 AND page_id IS NOT NULL GROUP BY page_id
)
SELECT v.page_id, h.page_name, v.views, v.rank FROM views v LEFT JOIN page_hierarchy h USING (page_id) WHERE v.rank <= 3
