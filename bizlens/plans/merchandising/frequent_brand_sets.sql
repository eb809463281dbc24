-- Sets of brands found together in at least one of 1,000 transactions.
WITH RECURSIVE b AS (
  SELECT l.l_orderkey AS txn, list_sort(list(DISTINCT p.p_brand)) AS items
  FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey WHERE p.p_brand IS NOT NULL GROUP BY 1
), g AS (
  SELECT txn, items, []::VARCHAR[] AS subset, 0::BIGINT AS place FROM b
  UNION ALL
  SELECT txn, items, list_append(subset, items[next]), next
  FROM (SELECT *, unnest(range(place + 1, len(items) + 1)) AS next FROM g)
)
SELECT array_to_string(subset, ' , ') AS brands, len(subset)::INTEGER AS size, count(*) AS txns,
       count(*) FILTER (WHERE len(subset) = len(items)) AS whole_baskets, 100.0::DOUBLE * count(*) / (SELECT count(*) FROM b) AS pct
FROM g WHERE len(subset) > 0 GROUP BY subset HAVING count(*) * 1000 >= (SELECT count(*) FROM b)
