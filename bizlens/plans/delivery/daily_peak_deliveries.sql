-- Per day, the most deliveries under way at once: every pickup and midnight is compared with all deliveries.
WITH deliveries AS (
  SELECT order_id, runner_id,
    CASE WHEN regexp_full_match(trim(pickup_time), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_CAST(trim(pickup_time) AS TIMESTAMP) END AS pickup_time,
    CASE WHEN distance IS NULL OR lower(trim(distance)) IN ('', 'null') THEN NULL
         ELSE TRY_CAST(nullif(regexp_extract(trim(distance), '^([0-9]+(\.[0-9]+)?)', 1), '') AS DECIMAL(8,2)) END AS distance_km,
    CASE WHEN duration IS NULL OR lower(trim(duration)) IN ('', 'null') THEN NULL
         ELSE TRY_CAST(nullif(regexp_extract(trim(duration), '^([0-9]+)', 1), '') AS INTEGER) END AS duration_min,
    CASE WHEN cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null') THEN NULL ELSE trim(cancellation) END AS cancellation,
    NOT (cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')) AS cancelled
  FROM (SELECT DISTINCT * FROM runner_orders)
),
counted AS (
  SELECT order_id, runner_id, pickup_time AS begins, pickup_time + to_minutes(duration_min) AS ends
  FROM deliveries WHERE NOT cancelled AND pickup_time IS NOT NULL AND duration_min > 0
), moments AS (
  SELECT begins AS moment FROM counted UNION SELECT begins::DATE::TIMESTAMP FROM counted
), levels AS (
  SELECT moment, count(*) AS peak, count(DISTINCT runner_id) AS runners
  FROM moments JOIN counted ON begins <= moment AND moment < ends GROUP BY moment
)
SELECT p.day, p.pickups, l.peak, l.moment AS peak_from, l.runners
FROM (SELECT begins::DATE AS day, count(*) AS pickups FROM counted GROUP BY ALL) p JOIN levels l ON p.day = l.moment::DATE
QUALIFY row_number() OVER (PARTITION BY p.day ORDER BY l.peak DESC, l.moment) = 1
