-- Each customer's steps in order with plan name, price and the next step's date.
WITH log AS (SELECT DISTINCT * FROM subscriptions WHERE plan_id IS NOT NULL),
plans(plan_id, plan_name, price) AS (VALUES (0, 'trial', 0.00::DECIMAL(5,2)), (1, 'basic monthly', 9.90),
  (2, 'pro monthly', 19.90), (3, 'pro annual', 199.00), (4, 'churn', NULL))
SELECT l.customer_id,
       row_number() OVER (PARTITION BY l.customer_id ORDER BY l.start_date, l.plan_id)::INTEGER AS step,
       l.plan_id, p.plan_name, p.price::DECIMAL(5,2) AS price, l.start_date,
       lead(l.start_date) OVER (PARTITION BY l.customer_id ORDER BY l.start_date, l.plan_id) AS next_start_date
FROM log l LEFT JOIN plans p USING (plan_id)
