-- Delivered orders and mean distance per customer.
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
per_order AS (
  SELECT order_id, min(customer_id) AS customer_id, count(*) AS items, min(order_time) AS order_time
  FROM customer_orders GROUP BY order_id
), metrics AS (
  SELECT p.order_id, p.customer_id, d.runner_id, p.items, p.order_time, d.pickup_time,
         date_sub('minute', p.order_time, d.pickup_time)::BIGINT AS pickup_wait_min,
         d.distance_km, d.duration_min,
         CASE WHEN d.duration_min <> 0 THEN d.distance_km::DOUBLE / (d.duration_min / 60.0) END AS speed_kmh
  FROM per_order p JOIN deliveries d USING (order_id)
  WHERE NOT d.cancelled
)
SELECT customer_id, count(*) AS delivered_orders, avg(distance_km::DOUBLE) AS avg_distance_km FROM metrics GROUP BY customer_id
