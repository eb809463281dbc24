-- Cleaned panel: month rebuilt as a date, rows without an id removed.
WITH raw AS (
  SELECT *, CASE WHEN _month BETWEEN 1 AND 12 AND _year BETWEEN 1 AND 9999 THEN make_date(_year, _month, 1) END AS month_date
  FROM (SELECT DISTINCT * FROM interest_metrics)
),
clean AS (
  SELECT month_date, interest_id, composition, index_value, ranking, percentile_ranking FROM raw WHERE interest_id IS NOT NULL
)
SELECT * FROM clean
