-- Distinct customers starting a trial per calendar month.
SELECT date_trunc('month', start_date)::DATE AS month_start, count(DISTINCT customer_id) AS trials
FROM subscriptions WHERE plan_id = 0
GROUP BY 1
