-- Days from first trial to first pro annual start, in 30-day buckets and overall.
WITH per_customer AS (
  SELECT customer_id, min(start_date) FILTER (WHERE plan_id = 0) AS trial,
         min(start_date) FILTER (WHERE plan_id = 3) AS annual
  FROM subscriptions GROUP BY customer_id
), d AS (
  SELECT datediff('day', trial, annual) AS days FROM per_customer
  WHERE trial IS NOT NULL AND annual IS NOT NULL
), b AS (
  SELECT greatest(ceil(days / 30.0) - 1, 0)::INTEGER AS bucket, days FROM d
)
SELECT bucket, (bucket * 30 + 1)::VARCHAR || '-' || (bucket * 30 + 30)::VARCHAR AS label,
       count(*) AS customers, avg(days)::DOUBLE AS avg_days,
       (SELECT count(*) FROM d) AS all_customers, (SELECT avg(days) FROM d)::DOUBLE AS all_avg_days
FROM b GROUP BY bucket
