-- Rows kept and removed and interests left per month under the six-month rule.
WITH raw AS (
  SELECT *, CASE WHEN _month BETWEEN 1 AND 12 AND _year BETWEEN 1 AND 9999 THEN make_date(_year, _month, 1) END AS month_date
  FROM (SELECT DISTINCT * FROM interest_metrics)
),
clean AS (
  SELECT month_date, interest_id, composition, index_value, ranking, percentile_ranking FROM raw WHERE interest_id IS NOT NULL
),
dated AS (SELECT * FROM clean WHERE month_date IS NOT NULL),
m AS (SELECT interest_id, count(DISTINCT month_date) AS months_present FROM dated GROUP BY interest_id),
l AS (SELECT d.*, m.months_present < 6 AS sparse FROM dated d JOIN m USING (interest_id))
SELECT month_date, count(*) FILTER (WHERE NOT sparse) AS rows_kept, count(*) FILTER (WHERE sparse) AS rows_removed,
  count(DISTINCT interest_id) FILTER (WHERE NOT sparse) AS interests_left,
  100.0 * count(*) FILTER (WHERE sparse) / count(*) AS removed_pct
FROM l GROUP BY month_date
