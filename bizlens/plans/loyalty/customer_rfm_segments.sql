-- Customers scored 1 to 5 by last purchase day, purchase days and spend.
WITH c AS (
  SELECT o.o_custkey AS customer_id, max(o.o_orderdate::DATE) AS last_day, count(DISTINCT o.o_orderdate::DATE) AS visit_days,
         sum(coalesce(p.p_retailprice::DECIMAL(12,2), 0))::DECIMAL(22,2) AS spend
  FROM lineitem l JOIN orders o ON o.o_orderkey = l.l_orderkey JOIN part p ON p.p_partkey = l.l_partkey
  WHERE o.o_custkey IS NOT NULL AND o.o_orderdate IS NOT NULL GROUP BY 1
)
SELECT customer_id, last_day, (max(last_day) OVER () - last_day)::INTEGER AS recency_days, visit_days, spend,
       (1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY visit_days) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM c
