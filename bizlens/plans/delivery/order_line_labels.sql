-- Readable label per line: product, excluded and extra topping names.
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
toppings(topping_id, topping_name) AS (VALUES (1, 'Bacon'), (2, 'BBQ Sauce'), (3, 'Beef'), (4, 'Cheese'), (5, 'Chicken'),
  (6, 'Mushrooms'), (7, 'Onions'), (8, 'Pepperoni'), (9, 'Peppers'), (10, 'Salami'), (11, 'Tomatoes'), (12, 'Tomato Sauce')),
products(pizza_id, product_name) AS (VALUES (1, 'Meatlovers'), (2, 'Vegetarian'), (3, 'Supreme')),
names AS (
  SELECT l.order_id, l.line_no,
    (SELECT string_agg(t.topping_name, ', ' ORDER BY t.topping_id) FROM toppings t WHERE list_contains(l.exclusions, t.topping_id)) AS ex,
    (SELECT string_agg(t.topping_name, ', ' ORDER BY t.topping_id) FROM toppings t WHERE list_contains(l.extras, t.topping_id)) AS ad
  FROM lines l
)
SELECT l.order_id, l.line_no, l.pizza_id,
  CASE WHEN p.product_name IS NOT NULL THEN p.product_name
    || CASE WHEN n.ex IS NOT NULL THEN ' - Exclude ' || n.ex ELSE '' END
    || CASE WHEN n.ad IS NOT NULL THEN ' - Extra ' || n.ad ELSE '' END END AS label
FROM lines l JOIN names n USING (order_id, line_no) LEFT JOIN products p USING (pizza_id)
