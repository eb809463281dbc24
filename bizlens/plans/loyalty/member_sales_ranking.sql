-- Every purchase with a member flag and the member-day rank.
WITH purchases AS (
  SELECT o.o_custkey AS customer_id, o.o_orderdate::DATE AS order_date, l.l_partkey AS product_id,
         p.p_name AS product_name, p.p_retailprice::DECIMAL(12,2) AS price, coalesce(p.p_type = 'PROMO', false) AS bonus
  FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN part p ON p.p_partkey = l.l_partkey
),
members AS (
  SELECT customer_id, order_date AS join_date FROM (
    SELECT customer_id, order_date, row_number() OVER (PARTITION BY customer_id ORDER BY order_date) AS n
    FROM (SELECT DISTINCT customer_id, order_date FROM purchases WHERE order_date IS NOT NULL)
    WHERE customer_id IN (SELECT c_custkey FROM customer WHERE c_custkey % 3 <> 0)
  ) WHERE n = 3
),
mp AS (SELECT p.*, m.join_date FROM purchases p JOIN members m USING (customer_id)),
f AS (
  SELECT p.*, CASE WHEN p.order_date >= m.join_date THEN 'Y' ELSE 'N' END AS member
  FROM purchases p LEFT JOIN members m USING (customer_id)
)
SELECT customer_id, order_date, product_id, product_name, price, member,
  CASE WHEN member = 'Y' THEN dense_rank() OVER (PARTITION BY customer_id, member ORDER BY order_date)::INTEGER END AS ranking
FROM f
