-- Net monthly flow and running closing balance per customer; deposits add, the rest subtracts.
WITH signed AS (
  SELECT customer_id, date_trunc('month', txn_date)::DATE AS month_start,
         CASE lower(trim(txn_type)) WHEN 'deposit' THEN txn_amount
              WHEN 'purchase' THEN -txn_amount WHEN 'withdrawal' THEN -txn_amount END AS amount
  FROM customer_transactions
), flows AS (
  SELECT customer_id, month_start, sum(amount)::BIGINT AS net_flow
  FROM signed WHERE amount IS NOT NULL GROUP BY 1, 2
)
SELECT customer_id, month_start, net_flow,
       sum(net_flow) OVER (PARTITION BY customer_id ORDER BY month_start
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS closing_balance
FROM flows
