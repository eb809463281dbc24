-- Interests per number of months present, cumulative share from the top.
WITH raw AS (
  SELECT *, CASE WHEN _month BETWEEN 1 AND 12 AND _year BETWEEN 1 AND 9999 THEN make_date(_year, _month, 1) END AS month_date
  FROM (SELECT DISTINCT * FROM interest_metrics)
),
clean AS (
  SELECT month_date, interest_id, composition, index_value, ranking, percentile_ranking FROM raw WHERE interest_id IS NOT NULL
),
dated AS (SELECT * FROM clean WHERE month_date IS NOT NULL),
levels AS (
  SELECT months_present, count(*) AS interests FROM (SELECT interest_id, count(DISTINCT month_date) AS months_present FROM dated GROUP BY 1) GROUP BY 1
)
SELECT months_present, interests,
  100.0 * sum(interests) OVER (ORDER BY months_present DESC) / sum(interests) OVER () AS cumulative_pct,
  (SELECT count(DISTINCT month_date) FROM dated) AS total_months
FROM levels
