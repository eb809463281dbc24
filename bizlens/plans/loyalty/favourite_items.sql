-- Each customer's most bought products, ties kept.
WITH purchases AS (
  SELECT o.o_custkey AS customer_id, o.o_orderdate::DATE AS order_date, l.l_partkey AS product_id,
         p.p_name AS product_name, p.p_retailprice::DECIMAL(12,2) AS price, coalesce(p.p_type = 'PROMO', false) AS bonus
  FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN part p ON p.p_partkey = l.l_partkey
),
c AS (SELECT customer_id, product_id, product_name, count(*) AS purchases FROM purchases GROUP BY 1, 2, 3)
SELECT customer_id, product_id, product_name, purchases FROM (SELECT *, max(purchases) OVER (PARTITION BY customer_id) AS mx FROM c) WHERE purchases = mx
