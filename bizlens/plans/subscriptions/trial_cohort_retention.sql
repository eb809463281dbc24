-- Share of each month's trial customers who hold a paid plan one, two and more months later.
WITH log AS (SELECT DISTINCT * FROM subscriptions WHERE plan_id IS NOT NULL),
s AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS step FROM log),
trials AS (SELECT customer_id, start_date AS t, date_trunc('month', start_date)::DATE AS cohort_month FROM s WHERE step = 1 AND plan_id = 0),
latest AS (SELECT max(start_date) AS latest FROM log),
checks AS (
  SELECT customer_id, cohort_month, k.k AS months, (t + to_months(k.k::INTEGER))::DATE AS day
  FROM trials, latest, (SELECT unnest(range(1, 600)) AS k) k
  WHERE cohort_month + to_months((k.k + 1)::INTEGER) <= latest
), held AS (
  SELECT c.customer_id, c.cohort_month, c.months, arg_max(s.plan_id, s.step) AS plan_id
  FROM checks c JOIN s ON s.customer_id IS NOT DISTINCT FROM c.customer_id AND s.start_date <= c.day GROUP BY 1, 2, 3
)
SELECT cohort_month, months::INTEGER AS months, count(*) AS customers, count(*) FILTER (WHERE plan_id IN (1, 2, 3)) AS paying,
       100.0::DOUBLE * count(*) FILTER (WHERE plan_id IN (1, 2, 3)) / count(*) AS pct
FROM held GROUP BY 1, 2
