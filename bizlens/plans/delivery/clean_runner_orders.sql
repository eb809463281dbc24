-- Cleaned dispatch rows with typed pickup time, distance and duration.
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
)
SELECT * FROM deliveries
