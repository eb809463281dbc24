-- Metric rows per month before cleaning, missing months as their own group.
WITH raw AS (
  SELECT *, CASE WHEN _month BETWEEN 1 AND 12 AND _year BETWEEN 1 AND 9999 THEN make_date(_year, _month, 1) END AS month_date
  FROM (SELECT DISTINCT * FROM interest_metrics)
)
SELECT month_date, count(*) AS rows FROM raw GROUP BY month_date
