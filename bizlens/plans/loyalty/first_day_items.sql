-- Distinct products bought on each customer's first purchase day.
WITH purchases AS (
  SELECT o.o_custkey AS customer_id, o.o_orderdate::DATE AS order_date, l.l_partkey AS product_id,
         p.p_name AS product_name, p.p_retailprice::DECIMAL(12,2) AS price, coalesce(p.p_type = 'PROMO', false) AS bonus
  FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN part p ON p.p_partkey = l.l_partkey
)
SELECT DISTINCT p.customer_id, f.first_day, p.product_id, p.product_name
FROM purchases p JOIN (SELECT customer_id, min(order_date) AS first_day FROM purchases GROUP BY 1) f
  ON f.customer_id IS NOT DISTINCT FROM p.customer_id AND p.order_date = f.first_day
