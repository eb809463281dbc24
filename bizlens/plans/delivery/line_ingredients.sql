-- Each line's ingredients: recipe minus exclusions plus extras, by name, doubles as 2x.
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
SELECT l.order_id, l.line_no, l.pizza_id,
  CASE WHEN p.product_name IS NOT NULL THEN p.product_name || ': ' || coalesce(
    (SELECT string_agg(CASE WHEN q.quantity = 2 THEN '2x' ELSE '' END || q.topping_name, ', ' ORDER BY lower(q.topping_name))
     FROM qty q WHERE q.order_id = l.order_id AND q.line_no = l.line_no AND q.quantity > 0), '') END AS ingredients
FROM lines l LEFT JOIN products p USING (pizza_id)
