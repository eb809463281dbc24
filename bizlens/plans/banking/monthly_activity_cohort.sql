-- Per month: customers with more than one deposit and exactly one purchase or one withdrawal.
WITH per_customer AS (
  SELECT customer_id, date_trunc('month', txn_date)::DATE AS month_start,
         count(*) FILTER (WHERE lower(trim(txn_type)) = 'deposit') AS d,
         count(*) FILTER (WHERE lower(trim(txn_type)) = 'purchase') AS p,
         count(*) FILTER (WHERE lower(trim(txn_type)) = 'withdrawal') AS w
  FROM customer_transactions
  GROUP BY 1, 2
)
SELECT month_start, count(*) FILTER (WHERE d > 1 AND (p = 1 OR w = 1)) AS customers
FROM per_customer GROUP BY month_start
