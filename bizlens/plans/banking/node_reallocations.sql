-- Per region: allocations, node changes and repeated stays on the previous node.
WITH a AS (
  SELECT *, lag(node_id) OVER (PARTITION BY customer_id ORDER BY start_date, end_date, node_id) AS prev_node
  FROM (SELECT DISTINCT * FROM customer_nodes)
)
SELECT region_id, count(*) AS allocations,
       count(*) FILTER (WHERE prev_node IS NOT NULL AND prev_node <> node_id) AS node_changes,
       count(*) FILTER (WHERE prev_node = node_id) AS repeated_stays
FROM a GROUP BY region_id
