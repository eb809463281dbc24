-- The plan each customer holds now: the last of its steps ordered by start date, then plan id.
WITH log AS (SELECT DISTINCT * FROM subscriptions WHERE plan_id IS NOT NULL),
plans(plan_id, plan_name) AS (VALUES (0, 'trial'), (1, 'basic monthly'), (2, 'pro monthly'), (3, 'pro annual'), (4, 'churn')),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn FROM log)
SELECT r.customer_id, r.plan_id, p.plan_name, r.start_date AS since
FROM ranked r LEFT JOIN plans p USING (plan_id) WHERE r.rn = 1
