-- Distinct customers per consecutive plan pair whose earlier step starts in 2024.
WITH log AS (SELECT DISTINCT * FROM subscriptions WHERE plan_id IS NOT NULL),
steps AS (
  SELECT *, lead(plan_id) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_plan FROM log
)
SELECT plan_id AS from_plan, next_plan AS to_plan, count(DISTINCT customer_id) AS customers
FROM steps WHERE year(start_date) = 2024 AND next_plan IS NOT NULL
GROUP BY 1, 2
