-- Each product's topping names in alphabetical order.
WITH named AS (
  SELECT DISTINCT r.pizza_id, r.topping_id, t.topping_name
  FROM pizza_recipes r JOIN pizza_toppings t USING (topping_id) WHERE t.topping_name IS NOT NULL
), lists AS (
  SELECT pizza_id, string_agg(topping_name, ', ' ORDER BY lower(topping_name), topping_name) AS ingredients FROM named GROUP BY 1
), products AS (SELECT pizza_id, min(pizza_name) AS pizza_name FROM pizza_recipes GROUP BY 1)
SELECT p.pizza_id, p.pizza_name, l.ingredients FROM products p LEFT JOIN lists l ON l.pizza_id IS NOT DISTINCT FROM p.pizza_id
