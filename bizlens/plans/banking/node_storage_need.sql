-- Storage need per node and month, day by day: every customer's balance on the node that held the customer.
WITH nets AS (
  SELECT customer_id, txn_date,
         sum(CASE lower(trim(txn_type)) WHEN 'deposit' THEN txn_amount ELSE -txn_amount END) AS net
  FROM customer_transactions
  WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL GROUP BY 1, 2
), balances AS (
  SELECT customer_id, txn_date, sum(net) OVER (PARTITION BY customer_id ORDER BY txn_date) AS balance FROM nets
), days AS (
  SELECT unnest(generate_series(date_trunc('month', min(txn_date)), last_day(max(txn_date)), INTERVAL 1 DAY))::DATE AS day FROM nets
), needs AS (
  SELECT c.customer_id, c.day, b.balance
  FROM (SELECT * FROM days, (SELECT DISTINCT customer_id FROM nets)) c
  ASOF JOIN balances b ON b.customer_id = c.customer_id AND c.day >= b.txn_date
), placed AS (
  SELECT n.customer_id, n.day, n.balance, arg_max(a.region_id, a.start_date) AS region_id, arg_max(a.node_id, a.start_date) AS node_id
  FROM needs n LEFT JOIN (SELECT DISTINCT * FROM customer_nodes) a
    ON a.customer_id = n.customer_id AND n.day BETWEEN a.start_date AND a.end_date
  WHERE n.balance > 0 GROUP BY 1, 2, 3
), totals AS (
  SELECT region_id, node_id, day, sum(balance) AS total FROM placed GROUP BY 1, 2, 3
)
SELECT region_id, node_id, date_trunc('month', day)::DATE AS month_start, max(total)::BIGINT AS peak_need,
       arg_max(day, (total, -epoch(day))) AS peak_day, (sum(total) / day(last_day(min(day))))::DOUBLE AS avg_need
FROM totals GROUP BY 1, 2, 3
