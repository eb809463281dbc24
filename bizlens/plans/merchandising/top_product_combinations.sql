-- Most frequent set of three distinct brands in one transaction.
WITH b AS (SELECT DISTINCT l.l_orderkey AS txn_id, p.p_brand AS item FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey WHERE p.p_brand IS NOT NULL),
t AS (
  SELECT a.item AS item_1, b2.item AS item_2, c.item AS item_3, count(*) AS txns
  FROM b a JOIN b b2 ON b2.txn_id = a.txn_id AND b2.item > a.item JOIN b c ON c.txn_id = a.txn_id AND c.item > b2.item
  GROUP BY 1, 2, 3
)
SELECT * FROM t WHERE txns = (SELECT max(txns) FROM t)
