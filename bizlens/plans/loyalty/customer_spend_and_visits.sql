-- Total spend and distinct purchase days per customer.
WITH purchases AS (
  SELECT o.o_custkey AS customer_id, o.o_orderdate::DATE AS order_date, l.l_partkey AS product_id,
         p.p_name AS product_name, p.p_retailprice::DECIMAL(12,2) AS price, coalesce(p.p_type = 'PROMO', false) AS bonus
  FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN part p ON p.p_partkey = l.l_partkey
)
SELECT customer_id, sum(price) AS spend, count(DISTINCT order_date) AS visit_days FROM purchases GROUP BY customer_id
