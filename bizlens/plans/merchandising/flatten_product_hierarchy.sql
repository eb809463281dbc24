-- One row per product with hierarchy names, price and combined name.
WITH h AS (
  SELECT p_partkey AS product_id, p_retailprice::DECIMAL(12,2) AS price,
         p_name || ' ' || p_brand || ' - ' || p_type AS product_name,
         p_type AS category_name, p_brand AS segment_name, p_name AS style_name
  FROM part
)
SELECT * FROM h
