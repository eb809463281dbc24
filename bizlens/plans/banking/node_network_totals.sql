-- Nodes, customers and allocations over all regions.
SELECT count(DISTINCT node_id) AS nodes, count(DISTINCT customer_id) AS customers, count(*) AS allocations
FROM (SELECT DISTINCT * FROM customer_nodes)
