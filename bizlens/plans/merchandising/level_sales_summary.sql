-- Quantity, revenue and discount per category and per segment.
WITH sales AS (
  SELECT l.l_orderkey AS txn_id, l.l_partkey AS product_id, l.l_quantity::INTEGER AS qty,
         p.p_retailprice::DECIMAL(12,2) AS price, round(l.l_discount * 100)::INTEGER AS discount
  FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey
),
h AS (
  SELECT p_partkey AS product_id, p_retailprice::DECIMAL(12,2) AS price,
         p_name || ' ' || p_brand || ' - ' || p_type AS product_name,
         p_type AS category_name, p_brand AS segment_name, p_name AS style_name
  FROM part
),
j AS (SELECT s.*, h.category_name, h.segment_name FROM sales s JOIN h USING (product_id))
SELECT 'category' AS level, category_name, NULL::VARCHAR AS segment_name, sum(qty)::BIGINT AS qty,
  sum(qty * price)::DECIMAL(24,2) AS gross_revenue, (sum(qty * price * discount) / 100)::DECIMAL(26,4) AS discount
FROM j GROUP BY category_name
UNION ALL
SELECT 'segment', category_name, segment_name, sum(qty)::BIGINT, sum(qty * price)::DECIMAL(24,2),
  (sum(qty * price * discount) / 100)::DECIMAL(26,4)
FROM j GROUP BY category_name, segment_name
