-- Percent of transactions containing each product.
WITH sales AS (
  SELECT l.l_orderkey AS txn_id, l.l_partkey AS product_id, l.l_quantity::INTEGER AS qty,
         p.p_retailprice::DECIMAL(12,2) AS price, round(l.l_discount * 100)::INTEGER AS discount
  FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey
)
SELECT product_id, count(DISTINCT txn_id) FILTER (WHERE qty >= 1) AS txns,
  100.0 * count(DISTINCT txn_id) FILTER (WHERE qty >= 1) / (SELECT count(DISTINCT txn_id) FROM sales) AS pct
FROM sales GROUP BY product_id
