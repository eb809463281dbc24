-- Customers who ever churned, and who churned right after a first-step trial.
WITH log AS (SELECT DISTINCT * FROM subscriptions WHERE plan_id IS NOT NULL),
steps AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS step FROM log
), per_customer AS (
  SELECT customer_id,
         bool_or(plan_id = 4) AS churned,
         bool_or(step = 1 AND plan_id = 0) AND bool_or(step = 2 AND plan_id = 4) AS after_trial
  FROM steps GROUP BY customer_id
)
SELECT count(*) AS customers,
       count(*) FILTER (WHERE churned) AS churned,
       100.0 * count(*) FILTER (WHERE churned) / count(*) AS churn_pct,
       count(*) FILTER (WHERE after_trial) AS churned_after_trial,
       100.0 * count(*) FILTER (WHERE after_trial) / count(*) AS churn_after_trial_pct
FROM per_customer
