-- Revenue share of product in segment, segment in category, category in total.
WITH sales AS (
  SELECT l.l_orderkey AS txn_id, l.l_partkey AS product_id, l.l_quantity::INTEGER AS qty,
         p.p_retailprice::DECIMAL(12,2) AS price, round(l.l_discount * 100)::INTEGER AS discount
  FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey
),
pt AS (
  SELECT product_id, sum(qty)::BIGINT AS qty, sum(qty * price)::DECIMAL(24,2) AS gross_revenue,
         (sum(qty * price * discount) / 100)::DECIMAL(26,4) AS discount
  FROM sales GROUP BY product_id
),
h AS (
  SELECT p_partkey AS product_id, p_retailprice::DECIMAL(12,2) AS price,
         p_name || ' ' || p_brand || ' - ' || p_type AS product_name,
         p_type AS category_name, p_brand AS segment_name, p_name AS style_name
  FROM part
),
p AS (SELECT pt.product_id, pt.gross_revenue AS revenue, h.category_name, h.segment_name FROM pt JOIN h USING (product_id)),
seg AS (SELECT category_name, segment_name, sum(revenue) AS revenue FROM p GROUP BY 1, 2),
cat AS (SELECT category_name, sum(revenue) AS revenue FROM seg GROUP BY 1)
SELECT 'product' AS level, category_name || ' / ' || segment_name AS parent, product_id::VARCHAR AS child,
  revenue::DECIMAL(24,2) AS revenue, 100.0 * revenue / sum(revenue) OVER (PARTITION BY category_name, segment_name) AS pct FROM p
UNION ALL
SELECT 'segment', category_name, segment_name, revenue::DECIMAL(24,2), 100.0 * revenue / sum(revenue) OVER (PARTITION BY category_name) FROM seg
UNION ALL
SELECT 'category', NULL, category_name, revenue::DECIMAL(24,2), 100.0 * revenue / sum(revenue) OVER () FROM cat
