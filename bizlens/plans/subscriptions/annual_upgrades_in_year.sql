-- Distinct customers starting pro annual during 2024.
SELECT count(DISTINCT customer_id) AS customers
FROM subscriptions WHERE plan_id = 3 AND year(start_date) = 2024
