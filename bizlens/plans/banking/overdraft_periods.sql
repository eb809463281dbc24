-- Periods with a balance below zero: from the first such day to the next day at zero or more.
WITH days AS (
  SELECT customer_id, txn_date,
         sum(CASE lower(trim(txn_type)) WHEN 'deposit' THEN txn_amount ELSE -txn_amount END) AS net
  FROM customer_transactions
  WHERE lower(trim(txn_type)) IN ('deposit', 'purchase', 'withdrawal') AND txn_amount IS NOT NULL GROUP BY 1, 2
), balances AS (
  SELECT customer_id, txn_date, sum(net) OVER (PARTITION BY customer_id ORDER BY txn_date)::BIGINT AS balance FROM days
), starts AS (
  SELECT *, balance < 0 AND coalesce(lag(balance) OVER (PARTITION BY customer_id ORDER BY txn_date), 0) >= 0 AS begins FROM balances
), periods AS (
  SELECT s.customer_id, s.txn_date AS start_date,
         (SELECT min(b.txn_date) FROM balances b WHERE b.customer_id IS NOT DISTINCT FROM s.customer_id
            AND b.txn_date > s.txn_date AND b.balance >= 0) AS end_date
  FROM starts s WHERE begins
)
SELECT p.customer_id, p.start_date, p.end_date, (p.end_date - p.start_date)::INTEGER AS days, min(b.balance) AS lowest_balance
FROM periods p JOIN balances b ON b.customer_id IS NOT DISTINCT FROM p.customer_id AND b.txn_date >= p.start_date
  AND (p.end_date IS NULL OR b.txn_date < p.end_date)
GROUP BY ALL
