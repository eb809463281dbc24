-- Delivered lines per product.
WITH lines AS (
  SELECT order_id, customer_id, pizza_id, exclusions, extras, order_time,
         row_number() OVER (PARTITION BY order_id ORDER BY pizza_id, exclusions, extras, customer_id, order_time)::INTEGER AS line_no
  FROM (
    SELECT order_id, customer_id, pizza_id, order_time,
      CASE WHEN exclusions IS NULL OR lower(trim(exclusions)) IN ('', 'null') THEN []::INTEGER[]
           ELSE list_transform(list_filter(list_transform(string_split(exclusions, ','), lambda p: trim(p)),
                                            lambda p: regexp_full_match(p, '[+-]?[0-9]+')), lambda p: TRY_CAST(p AS INTEGER)) END AS exclusions,
      CASE WHEN extras IS NULL OR lower(trim(extras)) IN ('', 'null') THEN []::INTEGER[]
           ELSE list_transform(list_filter(list_transform(string_split(extras, ','), lambda p: trim(p)),
                                            lambda p: regexp_full_match(p, '[+-]?[0-9]+')), lambda p: TRY_CAST(p AS INTEGER)) END AS extras
    FROM customer_orders)
),
deliveries AS (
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
status AS (
  SELECT l.*, coalesce(NOT d.cancelled, false) AS delivered, coalesce(d.cancelled, false) AS cancelled
  FROM lines l LEFT JOIN deliveries d USING (order_id)
),
products(pizza_id, product_name) AS (VALUES (1, 'Meatlovers'), (2, 'Vegetarian'), (3, 'Supreme'))
SELECT s.pizza_id, p.product_name, count(*) AS delivered_items
FROM status s LEFT JOIN products p USING (pizza_id) WHERE s.delivered GROUP BY s.pizza_id, p.product_name
