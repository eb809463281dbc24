-- Orphan interest ids in each direction.
SELECT (SELECT count(DISTINCT interest_id) FROM interest_metrics) AS metric_ids,
  (SELECT count(DISTINCT id) FROM interest_map) AS map_ids,
  (SELECT count(DISTINCT interest_id) FROM interest_metrics WHERE interest_id IS NOT NULL AND interest_id NOT IN (SELECT id FROM interest_map WHERE id IS NOT NULL)) AS not_in_map,
  (SELECT count(DISTINCT id) FROM interest_map WHERE id IS NOT NULL AND id NOT IN (SELECT interest_id FROM interest_metrics WHERE interest_id IS NOT NULL)) AS not_in_metrics
