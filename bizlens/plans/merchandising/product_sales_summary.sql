-- Per product: quantity, gross revenue and exact discount.
WITH sales AS (
  SELECT l.l_orderkey AS txn_id, l.l_partkey AS product_id, l.l_quantity::INTEGER AS qty,
         p.p_retailprice::DECIMAL(12,2) AS price, round(l.l_discount * 100)::INTEGER AS discount
  FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey
),
pt AS (
  SELECT product_id, sum(qty)::BIGINT AS qty, sum(qty * price)::DECIMAL(24,2) AS gross_revenue,
         (sum(qty * price * discount) / 100)::DECIMAL(26,4) AS discount
  FROM sales GROUP BY product_id
)
SELECT * FROM pt
