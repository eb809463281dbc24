-- Longest minus shortest duration of each runner's deliveries.
WITH d AS (
  SELECT runner_id, CASE WHEN cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')
         THEN TRY_CAST(nullif(regexp_extract(trim(duration), '^([0-9]+)', 1), '') AS INTEGER) END AS m
  FROM (SELECT DISTINCT * FROM runner_orders)
)
SELECT runner_id, max(m) AS longest_min, min(m) AS shortest_min, max(m) - min(m) AS spread_min FROM d GROUP BY 1
