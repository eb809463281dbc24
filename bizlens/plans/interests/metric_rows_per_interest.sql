-- Cleaned rows and distinct months per mapped interest.
WITH raw AS (
  SELECT *, CASE WHEN _month BETWEEN 1 AND 12 AND _year BETWEEN 1 AND 9999 THEN make_date(_year, _month, 1) END AS month_date
  FROM (SELECT DISTINCT * FROM interest_metrics)
),
clean AS (
  SELECT month_date, interest_id, composition, index_value, ranking, percentile_ranking FROM raw WHERE interest_id IS NOT NULL
)
SELECT c.interest_id, m.interest_name, count(*) AS rows, count(DISTINCT c.month_date) AS months
FROM clean c JOIN interest_map m ON m.id = c.interest_id GROUP BY c.interest_id, m.interest_name
