-- Cleaned order lines: parsed lists and per-order line numbers.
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
)
SELECT order_id, line_no, customer_id, pizza_id, exclusions, extras, order_time FROM lines
