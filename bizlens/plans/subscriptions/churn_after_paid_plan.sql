-- Churn steps per plan held just before churning, with their share of all churn steps.
WITH log AS (SELECT DISTINCT * FROM subscriptions WHERE plan_id IS NOT NULL),
plans(plan_id, plan_name) AS (VALUES (0, 'trial'), (1, 'basic monthly'), (2, 'pro monthly'), (3, 'pro annual'), (4, 'churn')),
s AS (SELECT *, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan FROM log),
c AS (SELECT plan_id, count(*) AS churns FROM s WHERE next_plan = 4 GROUP BY plan_id)
SELECT c.plan_id, p.plan_name, c.churns, 100.0 * c.churns / sum(c.churns) OVER () AS pct
FROM c LEFT JOIN plans p USING (plan_id)
