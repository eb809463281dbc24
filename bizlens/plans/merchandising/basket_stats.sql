-- Transactions, share and per-transaction means by membership and overall.
WITH sales AS (
  SELECT l.l_orderkey AS txn_id, l.l_partkey AS product_id, l.l_quantity::INTEGER AS qty,
         p.p_retailprice::DECIMAL(12,2) AS price, round(l.l_discount * 100)::INTEGER AS discount
  FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey
),
tx AS (
  SELECT txn_id, count(DISTINCT product_id) AS products, sum(qty * price)::DECIMAL(24,2) AS revenue,
         round(sum(qty * price * discount) / 100.0, 0) AS discount
  FROM sales GROUP BY txn_id
),
m AS (
  SELECT tx.*, coalesce(o.o_custkey % 3 <> 0, false) AS member FROM tx LEFT JOIN orders o ON o.o_orderkey = tx.txn_id
),
g AS (
  SELECT member, count(*) AS txns, avg(products)::DOUBLE AS avg_distinct_products, avg(revenue::DOUBLE) AS avg_revenue,
         avg(discount::DOUBLE) AS avg_discount FROM m GROUP BY member
  UNION ALL
  SELECT NULL, count(*), avg(products)::DOUBLE, avg(revenue::DOUBLE), avg(discount::DOUBLE) FROM m
)
SELECT member, txns, 100.0 * txns / (SELECT count(*) FROM m) AS txn_pct, avg_distinct_products, avg_revenue, avg_discount FROM g
