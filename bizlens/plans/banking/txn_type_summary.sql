-- Count and total amount per trimmed, lower-cased transaction type.
SELECT lower(trim(txn_type)) AS txn_type, count(*) AS txns, sum(txn_amount)::BIGINT AS total_amount
FROM customer_transactions
GROUP BY 1
