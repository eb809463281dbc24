-- Mean deposit count and mean deposit total over customers with a deposit.
WITH per_customer AS (
  SELECT customer_id, count(*) AS n, sum(txn_amount) AS amount
  FROM customer_transactions
  WHERE lower(trim(txn_type)) = 'deposit'
  GROUP BY customer_id
)
SELECT count(*) AS customers, avg(n)::DOUBLE AS avg_deposits, avg(amount)::DOUBLE AS avg_deposit_amount
FROM per_customer
