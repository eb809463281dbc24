-- Exact quartiles of revenue per transaction.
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
c AS (SELECT revenue, count(*) OVER (ORDER BY revenue RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
              count(*) OVER () AS total FROM tx WHERE revenue IS NOT NULL)
SELECT min(revenue) FILTER (WHERE cum * 100 >= 25 * total) AS p25,
       min(revenue) FILTER (WHERE cum * 100 >= 50 * total) AS p50,
       min(revenue) FILTER (WHERE cum * 100 >= 75 * total) AS p75 FROM c
