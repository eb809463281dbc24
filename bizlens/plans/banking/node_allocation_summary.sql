-- Per region: allocation rows (repeats once), distinct customers, distinct nodes.
SELECT region_id,
       count(*) AS allocations,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT node_id) AS nodes
FROM (SELECT DISTINCT * FROM customer_nodes)
GROUP BY region_id
