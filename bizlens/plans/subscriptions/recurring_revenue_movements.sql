-- Monthly recurring revenue and its changes, from the plan every customer holds at every month's end.
WITH log AS (
  SELECT DISTINCT customer_id, plan_id, start_date FROM subscriptions WHERE plan_id IS NOT NULL AND start_date IS NOT NULL
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(start_date)), date_trunc('month', max(start_date)), INTERVAL 1 MONTH))::DATE AS month_start
  FROM log
), held AS (
  SELECT month_start, customer_id, CASE plan_id WHEN 1 THEN 118.80 WHEN 2 THEN 238.80 WHEN 3 THEN 199.00 ELSE 0 END AS now
  FROM months JOIN log ON start_date <= last_day(month_start)
  QUALIFY row_number() OVER (PARTITION BY month_start, customer_id ORDER BY start_date DESC, plan_id DESC) = 1
), moves AS (
  SELECT *, coalesce(lag(now) OVER w, 0) AS before,
    coalesce(max(now) OVER (PARTITION BY customer_id ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS best
  FROM held WINDOW w AS (PARTITION BY customer_id ORDER BY month_start)
)
SELECT month_start, sum(before)::DOUBLE / 12 AS opening,
  coalesce(sum(now) FILTER (WHERE now > 0 AND best = 0), 0)::DOUBLE / 12 AS new_revenue,
  coalesce(sum(now) FILTER (WHERE now > 0 AND before = 0 AND best > 0), 0)::DOUBLE / 12 AS returning_revenue,
  coalesce(sum(now - before) FILTER (WHERE now > before AND before > 0), 0)::DOUBLE / 12 AS expansion,
  coalesce(sum(before - now) FILTER (WHERE now < before AND now > 0), 0)::DOUBLE / 12 AS contraction,
  coalesce(sum(before) FILTER (WHERE now = 0 AND before > 0), 0)::DOUBLE / 12 AS churned,
  sum(now)::DOUBLE / 12 AS closing, count(*) FILTER (WHERE now > 0) AS paying_customers
FROM moves GROUP BY month_start
