-- Total quantity of each topping over delivered lines.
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
toppings(topping_id, topping_name) AS (VALUES (1, 'Bacon'), (2, 'BBQ Sauce'), (3, 'Beef'), (4, 'Cheese'), (5, 'Chicken'),
  (6, 'Mushrooms'), (7, 'Onions'), (8, 'Pepperoni'), (9, 'Peppers'), (10, 'Salami'), (11, 'Tomatoes'), (12, 'Tomato Sauce')),
recipes(pizza_id, topping_id) AS (
  SELECT 1, unnest([1, 2, 3, 4, 5, 6, 8, 10]) UNION ALL SELECT 2, unnest([4, 6, 7, 9, 11, 12])
  UNION ALL SELECT 3, unnest([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12])),
qty AS (
  SELECT l.order_id, l.line_no, t.topping_id, t.topping_name,
    (CASE WHEN r.topping_id IS NOT NULL AND NOT list_contains(l.exclusions, t.topping_id) THEN 1 ELSE 0 END
     + CASE WHEN list_contains(l.extras, t.topping_id) THEN 1 ELSE 0 END) AS quantity
  FROM lines l CROSS JOIN toppings t
  LEFT JOIN recipes r ON r.pizza_id = l.pizza_id AND r.topping_id = t.topping_id
  WHERE l.pizza_id IN (1, 2, 3)
)
SELECT q.topping_id, q.topping_name, sum(q.quantity)::BIGINT AS quantity
FROM qty q JOIN lines l USING (order_id, line_no) JOIN deliveries d ON d.order_id = l.order_id AND NOT d.cancelled
GROUP BY q.topping_id, q.topping_name HAVING sum(q.quantity) > 0
