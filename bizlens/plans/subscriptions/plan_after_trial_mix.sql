-- Plan at step 2 as a share of all customers in the log.
WITH log AS (SELECT DISTINCT * FROM subscriptions WHERE plan_id IS NOT NULL),
plans(plan_id, plan_name) AS (VALUES (0, 'trial'), (1, 'basic monthly'), (2, 'pro monthly'), (3, 'pro annual'), (4, 'churn')),
steps AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS step FROM log
)
SELECT s.plan_id, p.plan_name, count(*) AS customers,
       100.0 * count(*) / (SELECT count(DISTINCT customer_id) FROM log) AS pct
FROM steps s LEFT JOIN plans p USING (plan_id)
WHERE s.step = 2
GROUP BY s.plan_id, p.plan_name
