-- Log rows dated after 2024, per plan.
WITH log AS (SELECT DISTINCT * FROM subscriptions WHERE plan_id IS NOT NULL),
plans(plan_id, plan_name) AS (VALUES (0, 'trial'), (1, 'basic monthly'), (2, 'pro monthly'), (3, 'pro annual'), (4, 'churn'))
SELECT l.plan_id, p.plan_name, count(*) AS events
FROM log l LEFT JOIN plans p USING (plan_id)
WHERE l.start_date > DATE '2024-12-31'
GROUP BY l.plan_id, p.plan_name
