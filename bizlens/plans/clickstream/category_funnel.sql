-- Product funnel summed per category.
WITH ev AS (SELECT DISTINCT ON (visit_id, sequence_number) * FROM web_events),
purchasing AS (SELECT DISTINCT visit_id FROM ev WHERE event_type = 3),
counts AS (
  SELECT e.page_id,
         count(*) FILTER (WHERE e.event_type = 1) AS views,
         count(*) FILTER (WHERE e.event_type = 2) AS cart_adds,
         count(*) FILTER (WHERE e.event_type = 2 AND p.visit_id IS NOT NULL) AS purchases
  FROM ev e LEFT JOIN purchasing p USING (visit_id) GROUP BY e.page_id
),
funnel AS (
  SELECT h.product_id, h.page_name, h.product_category,
         coalesce(c.views, 0) AS views, coalesce(c.cart_adds, 0) AS cart_adds,
         coalesce(c.cart_adds - c.purchases, 0) AS abandoned, coalesce(c.purchases, 0) AS purchases
  FROM page_hierarchy h LEFT JOIN counts c USING (page_id) WHERE h.product_id IS NOT NULL
)
SELECT product_category, sum(views)::BIGINT AS views, sum(cart_adds)::BIGINT AS cart_adds, sum(abandoned)::BIGINT AS abandoned, sum(purchases)::BIGINT AS purchases FROM funnel GROUP BY product_category
