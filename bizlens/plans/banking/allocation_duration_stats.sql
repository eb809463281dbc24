-- Closed allocation days per region and overall: counts, mean and discrete percentiles.
WITH alloc AS (
  SELECT region_id, end_date = DATE '9999-12-31' AS is_open,
         CASE WHEN end_date <> DATE '9999-12-31' THEN datediff('day', start_date, end_date) END AS days
  FROM (SELECT DISTINCT * FROM customer_nodes)
), grouped AS (
  SELECT region_id, is_open, days FROM alloc
  UNION ALL
  SELECT NULL::INTEGER, is_open, days FROM alloc
), closed AS (
  SELECT region_id, days,
         count(*) OVER (PARTITION BY region_id ORDER BY days RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         count(*) OVER (PARTITION BY region_id) AS total
  FROM grouped WHERE NOT is_open
), pct AS (
  SELECT region_id,
         min(days) FILTER (WHERE cum * 100 >= 50 * total) AS p50,
         min(days) FILTER (WHERE cum * 100 >= 80 * total) AS p80,
         min(days) FILTER (WHERE cum * 100 >= 95 * total) AS p95
  FROM closed GROUP BY region_id
), counts AS (
  SELECT region_id,
         count(*) FILTER (WHERE NOT is_open) AS closed,
         count(*) FILTER (WHERE is_open) AS open,
         avg(days) FILTER (WHERE NOT is_open) AS avg_days
  FROM grouped GROUP BY region_id
)
SELECT c.region_id, c.closed, c.open, c.avg_days,
       p.p50::INTEGER AS p50, p.p80::INTEGER AS p80, p.p95::INTEGER AS p95
FROM counts c LEFT JOIN pct p ON c.region_id IS NOT DISTINCT FROM p.region_id
