-- Times each known topping is excluded and added, dense-ranked per kind.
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
changes AS (
  SELECT order_id, line_no, 'exclusion' AS kind, generate_subscripts(exclusions, 1)::INTEGER AS pos, unnest(exclusions) AS topping_id FROM lines
  UNION ALL
  SELECT order_id, line_no, 'extra', generate_subscripts(extras, 1)::INTEGER, unnest(extras) FROM lines
),
toppings(topping_id, topping_name) AS (VALUES (1, 'Bacon'), (2, 'BBQ Sauce'), (3, 'Beef'), (4, 'Cheese'), (5, 'Chicken'),
  (6, 'Mushrooms'), (7, 'Onions'), (8, 'Pepperoni'), (9, 'Peppers'), (10, 'Salami'), (11, 'Tomatoes'), (12, 'Tomato Sauce'))
SELECT c.kind, c.topping_id, t.topping_name, count(*) AS times,
  dense_rank() OVER (PARTITION BY c.kind ORDER BY count(*) DESC)::INTEGER AS rank
FROM changes c JOIN toppings t USING (topping_id) GROUP BY c.kind, c.topping_id, t.topping_name
