-- Share of customers whose last closing balance exceeds the first by more than 5 percent.
WITH signed AS (
  SELECT customer_id, date_trunc('month', txn_date)::DATE AS month_start,
         CASE lower(trim(txn_type)) WHEN 'deposit' THEN txn_amount
              WHEN 'purchase' THEN -txn_amount WHEN 'withdrawal' THEN -txn_amount END AS amount
  FROM customer_transactions
), flows AS (
  SELECT customer_id, month_start, sum(amount) AS net_flow
  FROM signed WHERE amount IS NOT NULL GROUP BY 1, 2
), balances AS (
  SELECT customer_id, month_start,
         sum(net_flow) OVER (PARTITION BY customer_id ORDER BY month_start) AS bal
  FROM flows
), ends AS (
  SELECT customer_id, arg_min(bal, month_start) AS first_bal, arg_max(bal, month_start) AS last_bal
  FROM balances GROUP BY customer_id
)
SELECT count(*) AS customers,
       count(*) FILTER (WHERE first_bal <> 0 AND 100.0 * (last_bal - first_bal) / abs(first_bal) > 5) AS qualifying,
       100.0 * count(*) FILTER (WHERE first_bal <> 0 AND 100.0 * (last_bal - first_bal) / abs(first_bal) > 5) / count(*) AS pct
FROM ends
