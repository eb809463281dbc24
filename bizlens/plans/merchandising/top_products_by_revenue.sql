-- Top three products by gross revenue, ties kept.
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
r AS (SELECT product_id, gross_revenue, rank() OVER (ORDER BY gross_revenue DESC)::INTEGER AS rank FROM pt)
SELECT r.product_id, h.product_name, r.gross_revenue, r.rank FROM r LEFT JOIN h USING (product_id) WHERE r.rank <= 3
