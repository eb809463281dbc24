-- Rows without a key and keys without a match, per link between two tables.
WITH links AS (
  SELECT 'web_events.cookie_id' AS child, 'web_users.cookie_id' AS parent, cookie_id::VARCHAR AS key,
         cookie_id NOT IN (SELECT cookie_id FROM web_users WHERE cookie_id IS NOT NULL) AS orphan FROM web_events
  UNION ALL
  SELECT 'web_events.page_id' AS child, 'page_hierarchy.page_id' AS parent, page_id::VARCHAR AS key,
         page_id NOT IN (SELECT page_id FROM page_hierarchy WHERE page_id IS NOT NULL) AS orphan FROM web_events
  UNION ALL
  SELECT 'customer_orders.order_id' AS child, 'runner_orders.order_id' AS parent, order_id::VARCHAR AS key,
         order_id NOT IN (SELECT order_id FROM runner_orders WHERE order_id IS NOT NULL) AS orphan FROM customer_orders
  UNION ALL
  SELECT 'runner_orders.order_id' AS child, 'customer_orders.order_id' AS parent, order_id::VARCHAR AS key,
         order_id NOT IN (SELECT order_id FROM customer_orders WHERE order_id IS NOT NULL) AS orphan FROM runner_orders
  UNION ALL
  SELECT 'runner_orders.runner_id' AS child, 'runners.runner_id' AS parent, runner_id::VARCHAR AS key,
         runner_id NOT IN (SELECT runner_id FROM runners WHERE runner_id IS NOT NULL) AS orphan FROM runner_orders
  UNION ALL
  SELECT 'ratings.order_id' AS child, 'runner_orders.order_id' AS parent, order_id::VARCHAR AS key,
         order_id NOT IN (SELECT order_id FROM runner_orders WHERE order_id IS NOT NULL) AS orphan FROM ratings
  UNION ALL
  SELECT 'customer_orders.pizza_id' AS child, 'pizza_recipes.pizza_id' AS parent, pizza_id::VARCHAR AS key,
         pizza_id NOT IN (SELECT pizza_id FROM pizza_recipes WHERE pizza_id IS NOT NULL) AS orphan FROM customer_orders
  UNION ALL
  SELECT 'pizza_recipes.topping_id' AS child, 'pizza_toppings.topping_id' AS parent, topping_id::VARCHAR AS key,
         topping_id NOT IN (SELECT topping_id FROM pizza_toppings WHERE topping_id IS NOT NULL) AS orphan FROM pizza_recipes
  UNION ALL
  SELECT 'customer_transactions.customer_id' AS child, 'customer_nodes.customer_id' AS parent, customer_id::VARCHAR AS key,
         customer_id NOT IN (SELECT customer_id FROM customer_nodes WHERE customer_id IS NOT NULL) AS orphan FROM customer_transactions
  UNION ALL
  SELECT 'interest_metrics.interest_id' AS child, 'interest_map.id' AS parent, interest_id::VARCHAR AS key,
         interest_id NOT IN (SELECT id FROM interest_map WHERE id IS NOT NULL) AS orphan FROM interest_metrics
)
SELECT child, parent, count(*) AS child_rows, count(*) FILTER (WHERE key IS NULL) AS null_rows,
       count(*) FILTER (WHERE key IS NOT NULL AND orphan) AS orphan_rows,
       count(DISTINCT key) FILTER (WHERE orphan) AS orphan_keys
FROM links GROUP BY child, parent
