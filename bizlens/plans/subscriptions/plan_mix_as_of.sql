-- Plan held on 2024-12-31 per customer, as a distribution.
WITH log AS (SELECT DISTINCT * FROM subscriptions WHERE plan_id IS NOT NULL),
plans(plan_id, plan_name) AS (VALUES (0, 'trial'), (1, 'basic monthly'), (2, 'pro monthly'), (3, 'pro annual'), (4, 'churn')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
  FROM log WHERE start_date <= DATE '2024-12-31'
)
SELECT r.plan_id, p.plan_name, count(*) AS customers,
       100.0 * count(*) / (SELECT count(*) FROM ranked WHERE rn = 1) AS pct
FROM ranked r LEFT JOIN plans p USING (plan_id)
WHERE r.rn = 1
GROUP BY r.plan_id, p.plan_name
